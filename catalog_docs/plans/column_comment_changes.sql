-- Columns whose comment (latest-loaded row of each day) changed from the day before the run day.
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
prev AS (SELECT strftime(CAST(day AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d') AS day FROM run),
latest AS (
    SELECT p_day, gdid, arg_max(c, etl_time) AS r FROM meta_column c
    WHERE p_day IN ((SELECT day FROM run), (SELECT day FROM prev)) GROUP BY p_day, gdid
)
SELECT a.gdid, a.r.table_gdid AS table_gdid, a.r.column_name AS column_name,
       b.r.column_comment AS comment_before, a.r.column_comment AS comment_after
FROM latest a JOIN latest b ON a.gdid = b.gdid
WHERE a.p_day = (SELECT day FROM run) AND b.p_day = (SELECT day FROM prev)
  AND a.r.column_comment IS DISTINCT FROM b.r.column_comment
