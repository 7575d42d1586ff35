-- The earliest wave in which each table of the run day can be loaded, written for DuckDB over the snapshot views.
WITH RECURSIVE run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
link AS (
    SELECT DISTINCT upstream_gdid AS a, downstream_gdid AS b
    FROM meta_lineage WHERE p_day = (SELECT day FROM run) AND upstream_gdid IS NOT NULL
),
node AS (
    SELECT gdid FROM meta_table WHERE p_day = (SELECT day FROM run) UNION SELECT a FROM link UNION SELECT b FROM link
),
leads(a, b) AS (SELECT a, b FROM link UNION SELECT leads.a, link.b FROM leads JOIN link ON link.a = leads.b),
unit AS (
    SELECT node.gdid, coalesce(least(node.gdid, min(x.b)), node.gdid) AS unit
    FROM node LEFT JOIN (SELECT x.a, x.b FROM leads x JOIN leads y ON x.a = y.b AND x.b = y.a) x ON x.a = node.gdid
    GROUP BY node.gdid
),
step AS (
    SELECT DISTINCT u.unit AS a, v.unit AS b
    FROM link JOIN unit u ON u.gdid = link.a JOIN unit v ON v.gdid = link.b WHERE u.unit <> v.unit
),
placed(unit, wave) AS (
    SELECT DISTINCT unit, 1 FROM unit
    UNION
    SELECT step.b, placed.wave + 1 FROM placed JOIN step ON step.a = placed.unit
)
SELECT unit.gdid, CAST(max(wave) AS INTEGER) AS wave FROM unit JOIN placed USING (unit) GROUP BY unit.gdid
