-- Databases, tables and table space per owner on the run day.
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
rep AS (
    SELECT gdid, arg_max(t, etl_time) AS r
    FROM meta_table t WHERE p_day = (SELECT day FROM run) GROUP BY gdid
),
sized AS (
    SELECT gdid, r.table_name AS table_name, r.db_name AS db_name, r.owner_name AS owner_name,
           r.create_time AS create_time, r.update_time AS update_time,
           CASE WHEN r.db_engine = 'hive' AND r.total_size >= 0 THEN r.total_size
                WHEN r.db_engine = 'mysql' AND r.data_length >= 0 THEN r.data_length END AS space
    FROM rep
),
dbs AS (SELECT owner_name, count(DISTINCT gdid) AS databases FROM meta_db WHERE p_day = (SELECT day FROM run) GROUP BY owner_name),
tabs AS (SELECT owner_name, count(*) AS tables, sum(space)::BIGINT AS bytes FROM sized GROUP BY owner_name),
stacked AS (
    SELECT owner_name, databases, 0 AS tables, NULL::BIGINT AS bytes FROM dbs
    UNION ALL SELECT owner_name, 0, tables, bytes FROM tabs
)
SELECT owner_name, sum(databases)::BIGINT AS databases, sum(tables)::BIGINT AS tables, sum(bytes)::BIGINT AS bytes
FROM stacked GROUP BY owner_name
