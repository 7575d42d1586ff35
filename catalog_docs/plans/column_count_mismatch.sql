-- Tables of the run day whose stated column count is null or differs from their distinct columns.
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
actual AS (
    SELECT coalesce(table_gdid, 'NULL') AS table_key, count(DISTINCT gdid) AS actual_columns
    FROM meta_column WHERE p_day = (SELECT day FROM run) GROUP BY 1
),
stated AS (SELECT DISTINCT gdid, table_cols FROM meta_table WHERE p_day = (SELECT day FROM run))
SELECT s.gdid, s.table_cols, coalesce(a.actual_columns, 0) AS actual_columns
FROM stated s LEFT JOIN actual a ON a.table_key = coalesce(s.gdid, 'NULL')
WHERE s.table_cols IS NULL OR s.table_cols <> coalesce(a.actual_columns, 0)
