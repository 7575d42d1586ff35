-- Rows written per snapshot and day, with distinct ids and exact repeats.
-- Written for DuckDB over the snapshot views.
WITH s AS (
    SELECT 'meta_db' AS source, p_day, count(*) AS rows, count(DISTINCT gdid) AS distinct_gdids,
           count(*) - count(DISTINCT meta_db) AS repeated_rows
    FROM meta_db GROUP BY p_day
    UNION ALL
    SELECT 'meta_table', p_day, count(*), count(DISTINCT gdid), count(*) - count(DISTINCT meta_table)
    FROM meta_table GROUP BY p_day
    UNION ALL
    SELECT 'meta_column', p_day, count(*), count(DISTINCT gdid), count(*) - count(DISTINCT meta_column)
    FROM meta_column GROUP BY p_day
)
SELECT * FROM s
