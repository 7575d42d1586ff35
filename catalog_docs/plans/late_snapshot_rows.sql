-- Rows that landed after their day's publish time (midnight after the day plus 6 hours).
-- Written for DuckDB over the snapshot views.
WITH rows_ AS (
    SELECT 'meta_db' AS source, gdid, p_day, etl_time FROM meta_db
    UNION ALL SELECT 'meta_table', gdid, p_day, etl_time FROM meta_table
    UNION ALL SELECT 'meta_column', gdid, p_day, etl_time FROM meta_column
)
SELECT source, p_day, count(*) AS late_rows, count(DISTINCT gdid) AS late_gdids, max(etl_time) AS last_etl_time
FROM rows_
WHERE etl_time > CAST(TRY_CAST(p_day AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 6 HOUR
GROUP BY source, p_day
