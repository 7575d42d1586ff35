-- Column rows of the run day whose engine differs from that of a table row they point at.
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
)
SELECT DISTINCT c.gdid, c.db_engine AS column_engine, t.db_engine AS table_engine
FROM meta_column c JOIN meta_table t ON t.gdid = c.table_gdid
WHERE c.p_day = (SELECT day FROM run) AND t.p_day = (SELECT day FROM run)
  AND c.db_engine IS DISTINCT FROM t.db_engine
