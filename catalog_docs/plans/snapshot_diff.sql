-- Resources added, removed or changed on the run day against the calendar day before.
-- Content is the set of distinct rows with p_day and etl_time ignored.
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
prev AS (SELECT strftime(CAST(day AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d') AS day FROM run),
rows_ AS (
    SELECT 'meta_db' AS source, gdid, p_day, CAST(ROW(gdid, gdid_md5, db_name, category, db_engine, status, db_level, db_comment, owner_name, table_number) AS VARCHAR) AS c FROM meta_db
    UNION ALL SELECT 'meta_table', gdid, p_day, CAST(ROW(gdid, gdid_md5, table_name, category, db_engine, total_size, data_length, db_name, status, table_comment, owner_name, create_time, update_time, table_cols) AS VARCHAR) FROM meta_table
    UNION ALL SELECT 'meta_column', gdid, p_day, CAST(ROW(gdid, gdid_md5, table_gdid, column_name, column_comment, column_type, is_partition_column, db_engine, column_index, ordinal_position, category, db_name, table_name) AS VARCHAR) FROM meta_column
),
sets AS (
    SELECT source, gdid,
           list_sort(list(DISTINCT c) FILTER (WHERE p_day = (SELECT day FROM run))) AS new_c,
           list_sort(list(DISTINCT c) FILTER (WHERE p_day = (SELECT day FROM prev))) AS old_c
    FROM rows_ WHERE p_day IN ((SELECT day FROM run), (SELECT day FROM prev))
    GROUP BY source, gdid
)
SELECT source, gdid,
       CASE WHEN old_c IS NULL THEN 'added' WHEN new_c IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM sets WHERE new_c IS DISTINCT FROM old_c
