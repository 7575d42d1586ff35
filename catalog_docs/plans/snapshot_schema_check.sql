-- Presence and Spark type of every field the documents need, per snapshot (names match case-insensitively).
-- Written for DuckDB over the snapshot views.
WITH required(source, field) AS (VALUES
    ('meta_db', 'gdid'), ('meta_db', 'gdid_md5'), ('meta_db', 'db_name'), ('meta_db', 'category'),
    ('meta_db', 'db_engine'), ('meta_db', 'status'), ('meta_db', 'db_level'), ('meta_db', 'db_comment'),
    ('meta_db', 'owner_name'), ('meta_db', 'table_number'), ('meta_db', 'p_day'),
    ('meta_table', 'gdid'), ('meta_table', 'gdid_md5'), ('meta_table', 'table_name'), ('meta_table', 'category'),
    ('meta_table', 'db_engine'), ('meta_table', 'total_size'), ('meta_table', 'data_length'), ('meta_table', 'db_name'),
    ('meta_table', 'status'), ('meta_table', 'table_comment'), ('meta_table', 'owner_name'), ('meta_table', 'create_time'),
    ('meta_table', 'update_time'), ('meta_table', 'table_cols'), ('meta_table', 'p_day'),
    ('meta_column', 'gdid'), ('meta_column', 'gdid_md5'), ('meta_column', 'table_gdid'), ('meta_column', 'column_name'),
    ('meta_column', 'column_comment'), ('meta_column', 'column_type'), ('meta_column', 'is_partition_column'),
    ('meta_column', 'db_engine'), ('meta_column', 'column_index'), ('meta_column', 'ordinal_position'),
    ('meta_column', 'category'), ('meta_column', 'db_name'), ('meta_column', 'table_name'), ('meta_column', 'p_day')
),
cols AS (
    SELECT table_name AS source, lower(column_name) AS field, data_type FROM information_schema.columns
)
SELECT r.source, r.field, c.field IS NOT NULL AS present,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean'
                        WHEN 'DATE' THEN 'date' ELSE lower(c.data_type) END AS data_type
FROM required r LEFT JOIN cols c ON c.source = r.source AND c.field = lower(r.field)
