-- The kept (latest-loaded) row of each resource and day per snapshot, and how many rows were dropped.
-- Written for DuckDB over the snapshot views.
WITH rows_ AS (
    SELECT 'meta_db' AS source, gdid, p_day, etl_time FROM meta_db
    UNION ALL SELECT 'meta_table', gdid, p_day, etl_time FROM meta_table
    UNION ALL SELECT 'meta_column', gdid, p_day, etl_time FROM meta_column
)
SELECT source, gdid, p_day, max(etl_time) AS etl_time, count(*) - 1 AS dropped_rows
FROM rows_ GROUP BY source, gdid, p_day
