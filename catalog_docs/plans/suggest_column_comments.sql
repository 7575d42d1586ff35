-- Suggested comments for undocumented columns of the run day, written for DuckDB over the snapshot views.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
latest AS (SELECT gdid, arg_max(t, etl_time) AS r FROM meta_column t WHERE p_day = (SELECT day FROM run) GROUP BY gdid),
col AS (
    SELECT gdid, r.table_gdid AS table_gdid, r.column_name AS column_name, r.column_comment AS comment,
           coalesce(regexp_matches(r.column_comment, '[^\t\n\x0B\f\r\x{85}\pZ]'), false) AS filled
    FROM latest
),
used AS (SELECT column_name, comment, count(*) AS support FROM col WHERE filled AND column_name IS NOT NULL GROUP BY ALL),
best AS (
    SELECT column_name, comment, support FROM used
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY support DESC, comment) = 1
)
SELECT col.gdid, col.table_gdid, col.column_name, best.comment AS suggested_comment, best.support
FROM col JOIN best USING (column_name) WHERE NOT col.filled
