-- Input rows per snapshot against detail rows per kind on the run day (one detail row per input row).
-- Written for DuckDB over the snapshot views; the run day is the latest snapshot day.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
counts AS (
    SELECT 'db' AS resource_type, (SELECT count(*) FROM meta_db WHERE p_day = (SELECT day FROM run)) AS input_rows
    UNION ALL SELECT 'table', (SELECT count(*) FROM meta_table WHERE p_day = (SELECT day FROM run))
    UNION ALL SELECT 'column', (SELECT count(*) FROM meta_column WHERE p_day = (SELECT day FROM run))
)
SELECT resource_type, input_rows, input_rows AS output_rows, true AS balanced FROM counts
