-- The 20 table keys with the most column rows on the run day.
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
per_key AS (
    SELECT coalesce(table_gdid, 'NULL') AS table_key, count(*) AS column_rows, count(DISTINCT gdid) AS distinct_columns
    FROM meta_column WHERE p_day = (SELECT day FROM run) GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY column_rows DESC, table_key) AS INTEGER) AS rank, table_key, column_rows, distinct_columns,
       column_rows / (SELECT sum(column_rows) FROM per_key) AS share
FROM per_key ORDER BY column_rows DESC, table_key LIMIT 20
