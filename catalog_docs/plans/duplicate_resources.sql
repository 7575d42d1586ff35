-- Ids occurring more than once in one day's snapshot, with their distinct whole-row versions.
-- Written for DuckDB over the snapshot views.
WITH db_v AS (SELECT p_day, gdid, count(*) AS rows, count(DISTINCT (gdid_md5, db_name, category, db_engine, status, db_level, db_comment, owner_name, table_number, etl_time)) AS versions FROM meta_db GROUP BY p_day, gdid),
     tb_v AS (SELECT p_day, gdid, count(*) AS rows, count(DISTINCT (gdid_md5, table_name, category, db_engine, total_size, data_length, db_name, status, table_comment, owner_name, create_time, update_time, table_cols, etl_time)) AS versions FROM meta_table GROUP BY p_day, gdid),
     col_v AS (SELECT p_day, gdid, count(*) AS rows, count(DISTINCT (gdid_md5, table_gdid, column_name, column_comment, column_type, is_partition_column, db_engine, column_index, ordinal_position, category, db_name, table_name, etl_time)) AS versions FROM meta_column GROUP BY p_day, gdid)
SELECT 'meta_db' AS source, p_day, gdid, rows, versions FROM db_v WHERE rows >= 2
UNION ALL SELECT 'meta_table', p_day, gdid, rows, versions FROM tb_v WHERE rows >= 2
UNION ALL SELECT 'meta_column', p_day, gdid, rows, versions FROM col_v WHERE rows >= 2
