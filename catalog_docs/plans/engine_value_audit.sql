-- Every stored engine value per snapshot over all days, flagging unrecognised ones.
-- Written for DuckDB over the snapshot views.
WITH engines AS (
    SELECT 'meta_db' AS source, db_engine FROM meta_db
    UNION ALL SELECT 'meta_table', db_engine FROM meta_table
    UNION ALL SELECT 'meta_column', db_engine FROM meta_column
)
SELECT source, db_engine AS engine, count(*) AS rows, coalesce(db_engine IN ('hive', 'mysql'), false) AS recognized
FROM engines GROUP BY source, db_engine
