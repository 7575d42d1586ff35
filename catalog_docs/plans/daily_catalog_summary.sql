-- Rows and distinct resources per day, kind and stated engine, over all days.
-- Written for DuckDB over the snapshot views.
WITH r AS (
    SELECT p_day, 'db' AS resource_type, coalesce(db_engine, 'NULL') AS engine, gdid FROM meta_db
    UNION ALL SELECT p_day, 'table', coalesce(db_engine, 'NULL'), gdid FROM meta_table
    UNION ALL SELECT p_day, 'column', coalesce(db_engine, 'NULL'), gdid FROM meta_column
)
SELECT p_day, resource_type, engine, count(*) AS rows, count(DISTINCT gdid) AS distinct_gdids
FROM r GROUP BY ALL
