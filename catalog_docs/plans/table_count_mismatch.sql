-- Databases of the run day whose stated table count is null or differs from the tables naming them.
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
actual AS (
    SELECT db_name, count(DISTINCT gdid) AS actual_tables
    FROM meta_table WHERE p_day = (SELECT day FROM run) AND db_name IS NOT NULL GROUP BY 1
),
stated AS (SELECT DISTINCT gdid, db_name, table_number FROM meta_db WHERE p_day = (SELECT day FROM run))
SELECT s.gdid, s.db_name, s.table_number, coalesce(a.actual_tables, 0) AS actual_tables
FROM stated s LEFT JOIN actual a ON a.db_name = s.db_name
WHERE s.table_number IS NULL OR s.table_number <> coalesce(a.actual_tables, 0)
