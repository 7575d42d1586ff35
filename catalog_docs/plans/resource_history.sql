-- Runs of consecutive snapshot days with identical content per resource, over all days.
-- Written for DuckDB over the snapshot views.
WITH rows_ AS (
    SELECT 'meta_db' AS source, gdid, p_day, CAST(ROW(gdid, gdid_md5, db_name, category, db_engine, status, db_level, db_comment, owner_name, table_number) AS VARCHAR) AS c FROM meta_db
    UNION ALL SELECT 'meta_table', gdid, p_day, CAST(ROW(gdid, gdid_md5, table_name, category, db_engine, total_size, data_length, db_name, status, table_comment, owner_name, create_time, update_time, table_cols) AS VARCHAR) FROM meta_table
    UNION ALL SELECT 'meta_column', gdid, p_day, CAST(ROW(gdid, gdid_md5, table_gdid, column_name, column_comment, column_type, is_partition_column, db_engine, column_index, ordinal_position, category, db_name, table_name) AS VARCHAR) FROM meta_column
),
daily AS (
    SELECT source, gdid, p_day, list_sort(list(DISTINCT c)) AS content FROM rows_ GROUP BY source, gdid, p_day
),
marked AS (
    SELECT *,
           CASE WHEN lag(p_day) OVER w IS NULL
                  OR CAST(lag(p_day) OVER w AS DATE) + INTERVAL 1 DAY <> CAST(p_day AS DATE)
                  OR lag(content) OVER w IS DISTINCT FROM content THEN 1 ELSE 0 END AS starts
    FROM daily WINDOW w AS (PARTITION BY source, gdid ORDER BY p_day)
),
runs AS (
    SELECT source, gdid, p_day, sum(starts) OVER (PARTITION BY source, gdid ORDER BY p_day) AS version FROM marked
)
SELECT source, gdid, min(p_day) AS valid_from, max(p_day) AS valid_to, CAST(version AS INTEGER) AS version
FROM runs GROUP BY source, gdid, version
