-- Database names of the run day carried by two or more database ids.
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
names AS (
    SELECT db_name, count(DISTINCT gdid) AS databases,
           coalesce(list_sort(list(DISTINCT db_engine) FILTER (WHERE db_engine IS NOT NULL)), []) AS engines
    FROM meta_db WHERE p_day = (SELECT day FROM run) AND db_name IS NOT NULL
    GROUP BY db_name HAVING count(DISTINCT gdid) >= 2
),
tabs AS (
    SELECT db_name, count(DISTINCT gdid) AS tables
    FROM meta_table WHERE p_day = (SELECT day FROM run) AND db_name IS NOT NULL GROUP BY 1
)
SELECT n.db_name, n.databases, n.engines, coalesce(t.tables, 0) AS tables
FROM names n LEFT JOIN tabs t ON t.db_name = n.db_name
