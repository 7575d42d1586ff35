-- Position text of each column row of the run day, by the row's own engine.
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
)
SELECT
    coalesce(gdid, 'NULL') AS gdid,
    coalesce(table_gdid, 'NULL') AS table_key,
    coalesce(db_engine, 'NULL') AS engine,
    CASE WHEN db_engine = 'hive' THEN coalesce(CAST(column_index AS VARCHAR), 'NULL')
         WHEN db_engine = 'mysql' THEN coalesce(CAST(ordinal_position AS VARCHAR), 'NULL')
         ELSE 'NULL' END AS col_index
FROM meta_column WHERE p_day = (SELECT day FROM run)
