-- Tables of the run day idle for 365 days on which no table in use depends, written for DuckDB over the snapshot views.
WITH RECURSIVE run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
rep AS (SELECT gdid, arg_max(t, etl_time) AS r FROM meta_table t WHERE p_day = (SELECT day FROM run) GROUP BY gdid),
judged AS (
    SELECT gdid, r, coalesce(coalesce(r.update_time, r.create_time)
                             < CAST(CAST((SELECT day FROM run) AS DATE) AS TIMESTAMP) - INTERVAL 365 DAY, false) AS idle
    FROM rep
),
needed(gdid) AS (
    SELECT gdid FROM judged WHERE NOT idle
    UNION
    SELECT l.upstream_gdid FROM needed JOIN meta_lineage l ON l.downstream_gdid = needed.gdid
    WHERE l.p_day = (SELECT day FROM run) AND l.upstream_gdid IS NOT NULL
)
SELECT gdid, r.table_name AS table_name, r.owner_name AS owner_name,
       CASE WHEN r.db_engine = 'hive' AND r.total_size >= 0 THEN r.total_size
            WHEN r.db_engine = 'mysql' AND r.data_length >= 0 THEN r.data_length END AS bytes
FROM judged WHERE idle AND gdid NOT IN (SELECT gdid FROM needed)
