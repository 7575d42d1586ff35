-- The 100 largest tables of the run day by space used, ties by id.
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
)
SELECT CAST(row_number() OVER (ORDER BY space DESC, gdid) AS INTEGER) AS rank, gdid, table_name, db_name, space
FROM sized WHERE space IS NOT NULL
ORDER BY space DESC, gdid LIMIT 100
