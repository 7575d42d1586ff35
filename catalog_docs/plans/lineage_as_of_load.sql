-- Each lineage row with the version of both its tables at its load time, written for DuckDB over the snapshot views.
WITH version AS (
    SELECT gdid, etl_time, arg_max({'name': table_name}, p_day) AS held FROM meta_table GROUP BY gdid, etl_time
)
SELECT l.downstream_gdid, l.upstream_gdid, l.p_day, l.etl_time,
       d.held.name AS downstream_name, d.etl_time AS downstream_loaded, u.held.name AS upstream_name, u.etl_time AS upstream_loaded
FROM meta_lineage l
ASOF LEFT JOIN version d ON l.downstream_gdid = d.gdid AND l.etl_time >= d.etl_time
ASOF LEFT JOIN version u ON l.upstream_gdid = u.gdid AND l.etl_time >= u.etl_time
