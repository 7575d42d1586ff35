-- Column rows and distinct columns per engine and base type on the run day.
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
)
SELECT db_engine AS engine,
       regexp_extract(lower(regexp_replace(column_type, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '^([^(<]*)', 1) AS base_type,
       count(*) AS column_rows, count(DISTINCT gdid) AS distinct_columns
FROM meta_column WHERE p_day = (SELECT day FROM run)
GROUP BY ALL
