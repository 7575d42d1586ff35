-- Tables of the run day that fill each other in circles, written for DuckDB over the snapshot views.
WITH RECURSIVE run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
link AS (
    SELECT DISTINCT upstream_gdid AS a, downstream_gdid AS b
    FROM meta_lineage WHERE p_day = (SELECT day FROM run) AND upstream_gdid IS NOT NULL
),
leads(a, b) AS (SELECT a, b FROM link UNION SELECT leads.a, link.b FROM leads JOIN link ON link.a = leads.b),
grouped AS (
    SELECT x.a AS gdid, min(x.b) AS other, count(*) + 1 AS tables
    FROM leads x JOIN leads y ON x.a = y.b AND x.b = y.a
    WHERE x.a <> x.b GROUP BY x.a
)
SELECT gdid, least(gdid, other) AS group_id, tables FROM grouped
