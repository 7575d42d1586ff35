-- Positions shared by two or more different columns of one table key on the run day.
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
keyed AS (
    SELECT coalesce(table_gdid, 'NULL') AS table_key,
           CASE WHEN db_engine = 'hive' THEN coalesce(CAST(column_index AS VARCHAR), 'NULL')
                WHEN db_engine = 'mysql' THEN coalesce(CAST(ordinal_position AS VARCHAR), 'NULL')
                ELSE 'NULL' END AS col_index,
           gdid, column_name
    FROM meta_column WHERE p_day = (SELECT day FROM run)
)
SELECT table_key, col_index, count(DISTINCT gdid) AS columns,
       coalesce(list_sort(list(DISTINCT column_name) FILTER (WHERE column_name IS NOT NULL)), []) AS names
FROM keyed WHERE col_index <> 'NULL'
GROUP BY 1, 2 HAVING count(DISTINCT gdid) >= 2
