-- Detail rows of the run day whose name contains the term "order", ignoring case.
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
names AS (
    SELECT coalesce(gdid, 'NULL') AS gdid, 'db' AS resource_type, coalesce(db_name, 'NULL') AS resource_name
    FROM meta_db WHERE p_day = (SELECT day FROM run)
    UNION ALL
    SELECT coalesce(gdid, 'NULL'), 'table', coalesce(table_name, 'NULL') FROM meta_table WHERE p_day = (SELECT day FROM run)
    UNION ALL
    SELECT coalesce(gdid, 'NULL'), 'column', coalesce(column_name, 'NULL') FROM meta_column WHERE p_day = (SELECT day FROM run)
)
SELECT * FROM names WHERE contains(lower(resource_name), lower('order'))
