-- Partition column names of the run day and how many tables use each.
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
)
SELECT column_name, count(DISTINCT coalesce(table_gdid, chr(0) || 'null')) AS tables, count(*) AS column_rows
FROM meta_column
WHERE p_day = (SELECT day FROM run) AND CAST(is_partition_column AS VARCHAR) = '1'
GROUP BY column_name
