-- Share of rows with a filled comment per kind and database name on the run day.
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
r AS (
    SELECT 'db' AS resource_type, db_name, db_comment AS comment FROM meta_db WHERE p_day = (SELECT day FROM run)
    UNION ALL SELECT 'table', db_name, table_comment FROM meta_table WHERE p_day = (SELECT day FROM run)
    UNION ALL SELECT 'column', db_name, column_comment FROM meta_column WHERE p_day = (SELECT day FROM run)
)
SELECT resource_type, db_name, count(*) AS rows,
       count(*) FILTER (WHERE comment IS NOT NULL AND regexp_replace(comment, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '') AS documented,
       count(*) FILTER (WHERE comment IS NOT NULL AND regexp_replace(comment, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '') / count(*) AS share
FROM r GROUP BY resource_type, db_name
