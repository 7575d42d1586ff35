-- Groups of tables of the run day that hold largely the same columns, written for DuckDB over the snapshot views.
WITH RECURSIVE run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
name AS (
    SELECT DISTINCT table_gdid AS gdid, lower(regexp_replace(column_name, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS name
    FROM meta_column
    WHERE p_day = (SELECT day FROM run) AND column_name IS NOT NULL
      AND table_gdid IN (SELECT gdid FROM meta_table WHERE p_day = (SELECT day FROM run))
),
size AS (SELECT gdid, count(*) AS names FROM name GROUP BY gdid),
shared AS (SELECT a.gdid AS a, b.gdid AS b, count(*) AS n FROM name a JOIN name b USING (name) WHERE a.gdid <> b.gdid GROUP BY ALL),
link AS (
    SELECT a, b FROM shared JOIN size x ON x.gdid = a JOIN size y ON y.gdid = b
    WHERE n / (x.names + y.names - n) >= 0.6
),
leads(a, b) AS (SELECT a, b FROM link UNION SELECT leads.a, link.b FROM leads JOIN link ON link.a = leads.b)
SELECT size.gdid, min(b) AS group_id, names FROM leads JOIN size ON size.gdid = leads.a GROUP BY size.gdid, names
