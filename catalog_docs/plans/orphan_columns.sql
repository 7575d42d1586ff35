-- Table keys of the run day's column rows that match no table row of the day.
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
col AS (SELECT coalesce(table_gdid, 'NULL') AS table_key, gdid FROM meta_column WHERE p_day = (SELECT day FROM run)),
tab AS (SELECT DISTINCT coalesce(gdid, 'NULL') AS table_key FROM meta_table WHERE p_day = (SELECT day FROM run))
SELECT table_key, count(*) AS column_rows, count(DISTINCT gdid) AS distinct_columns
FROM col WHERE table_key NOT IN (SELECT table_key FROM tab)
GROUP BY table_key
