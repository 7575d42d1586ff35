-- Tables of the run day that no column row of the day points at.
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
col AS (SELECT DISTINCT coalesce(table_gdid, 'NULL') AS table_key FROM meta_column WHERE p_day = (SELECT day FROM run))
SELECT gdid, count(*) AS table_rows
FROM meta_table
WHERE p_day = (SELECT day FROM run) AND coalesce(gdid, 'NULL') NOT IN (SELECT table_key FROM col)
GROUP BY gdid
