-- The 50 tables whose space grew most from the day before the run day.
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
rep AS (
    SELECT p_day, gdid, arg_max(t, etl_time) AS r
    FROM meta_table t
    WHERE p_day IN ((SELECT day FROM run), strftime(CAST((SELECT day FROM run) AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d'))
    GROUP BY p_day, gdid
),
sized AS (
    SELECT p_day, gdid,
           CASE WHEN r.db_engine = 'hive' AND r.total_size >= 0 THEN r.total_size
                WHEN r.db_engine = 'mysql' AND r.data_length >= 0 THEN r.data_length END AS space
    FROM rep
),
both_days AS (
    SELECT b.gdid, b.space AS space_before, a.space AS space_after, a.space - b.space AS growth
    FROM sized b JOIN sized a ON a.gdid = b.gdid
    WHERE a.p_day = (SELECT day FROM run) AND b.p_day <> (SELECT day FROM run)
      AND a.space IS NOT NULL AND b.space IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY growth DESC, gdid) AS INTEGER) AS rank, gdid, space_before, space_after, growth
FROM both_days ORDER BY growth DESC, gdid LIMIT 50
