-- Tables of the run day holding column names equal up to case and outer Unicode white space.
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
folded AS (
    SELECT table_gdid, lower(regexp_replace(column_name, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS folded_name, column_name
    FROM meta_column
    WHERE p_day = (SELECT day FROM run) AND table_gdid IS NOT NULL AND column_name IS NOT NULL
)
SELECT table_gdid, folded_name, list_sort(list(DISTINCT column_name)) AS spellings
FROM folded GROUP BY 1, 2
HAVING count(DISTINCT column_name) >= 2
