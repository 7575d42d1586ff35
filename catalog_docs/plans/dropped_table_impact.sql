-- Tables of the run day that depend on a table dropped since the day before, written for DuckDB over the snapshot views.
WITH RECURSIVE run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
prev AS (SELECT strftime(CAST(day AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d') AS day FROM run),
today AS (SELECT gdid, arg_max(t, etl_time) AS r FROM meta_table t WHERE p_day = (SELECT day FROM run) GROUP BY gdid),
link AS (
    SELECT DISTINCT upstream_gdid AS up, downstream_gdid AS down
    FROM meta_lineage WHERE p_day = (SELECT day FROM prev) AND upstream_gdid IS NOT NULL
),
reached(gdid, hops) USING KEY (gdid) AS (
    SELECT DISTINCT gdid, 0 FROM meta_table
    WHERE p_day = (SELECT day FROM prev) AND gdid NOT IN (SELECT gdid FROM today)
    UNION
    SELECT link.down, min(reached.hops) + 1
    FROM reached JOIN link ON link.up = reached.gdid LEFT JOIN recurring.reached seen ON seen.gdid = link.down
    WHERE seen.gdid IS NULL GROUP BY link.down
)
SELECT t.gdid, t.r.table_name AS table_name, t.r.owner_name AS owner_name, hops
FROM today t JOIN reached USING (gdid) WHERE hops > 0
