-- Tables of the run day unchanged for at least 365 days before the day began.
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
last AS (
    SELECT gdid, table_name, owner_name, coalesce(update_time, create_time) AS last_change,
           CAST(CAST((SELECT day FROM run) AS DATE) AS TIMESTAMP) AS day_start
    FROM sized
)
SELECT gdid, table_name, owner_name, last_change,
       CAST(floor((epoch(day_start) - epoch(last_change)) / 86400) AS INTEGER) AS idle_days
FROM last
WHERE last_change IS NOT NULL AND last_change < day_start - INTERVAL 365 DAY
