-- Each table of the run day with the database ids carrying its db_name that day.
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
tabs AS (SELECT DISTINCT gdid, db_name FROM meta_table WHERE p_day = (SELECT day FROM run)),
dbs AS (SELECT DISTINCT db_name, gdid AS database_id FROM meta_db WHERE p_day = (SELECT day FROM run) AND db_name IS NOT NULL),
linked AS (
    SELECT t.gdid, t.db_name, coalesce(list_sort(list(DISTINCT d.database_id) FILTER (WHERE d.database_id IS NOT NULL)), []) AS database_ids
    FROM tabs t LEFT JOIN dbs d ON d.db_name = t.db_name
    GROUP BY t.gdid, t.db_name
)
SELECT gdid, db_name, database_ids,
       CASE WHEN len(database_ids) = 1 THEN 'unique' WHEN len(database_ids) > 1 THEN 'ambiguous' ELSE 'unresolved' END AS resolution
FROM linked
