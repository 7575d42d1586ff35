-- Every listed column of the tables of the run day, written for DuckDB straight from the snapshot views.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
tb AS (SELECT * FROM meta_table WHERE p_day = (SELECT day FROM run)),
entry AS (
    SELECT coalesce(table_gdid, 'NULL') AS table_gdid,
           CASE WHEN db_engine = 'hive' THEN coalesce(CAST(column_index AS VARCHAR), 'NULL')
                WHEN db_engine = 'mysql' THEN coalesce(CAST(ordinal_position AS VARCHAR), 'NULL')
                ELSE 'NULL' END AS col_index,
           coalesce(column_name, 'NULL') AS name,
           coalesce(column_type, 'NULL') AS data_type,
           coalesce(column_comment, 'NULL') AS description,
           coalesce(is_partition_column = 1, false) AS flagged
    FROM meta_column WHERE p_day = (SELECT day FROM run)
),
listed AS (
    SELECT * EXCLUDE (flagged),
           row_number() OVER (PARTITION BY table_gdid
               ORDER BY TRY_CAST(col_index AS BIGINT) IS NULL, TRY_CAST(col_index AS BIGINT), col_index, name, data_type, description) AS position,
           bool_or(flagged) OVER (PARTITION BY table_gdid, col_index, name, data_type, description) AS is_partition
    FROM entry
)
SELECT tb.gdid AS table_gdid, coalesce(tb.table_name, 'NULL') AS table_name, coalesce(tb.db_name, 'NULL') AS db_name,
       listed.position, col_index, name, data_type, description, is_partition
FROM tb JOIN listed ON listed.table_gdid = tb.gdid
