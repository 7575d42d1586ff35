-- One lineage document per table of the run day, written for DuckDB over the snapshot views.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
names AS (
    SELECT gdid, coalesce(arg_max(t, etl_time).table_name, 'NULL') AS name
    FROM meta_table t WHERE p_day = (SELECT day FROM run) GROUP BY gdid
),
link AS (
    SELECT DISTINCT upstream_gdid AS up, downstream_gdid AS down
    FROM meta_lineage WHERE p_day = (SELECT day FROM run) AND upstream_gdid IS NOT NULL
),
filled_from AS (
    SELECT down AS gdid, to_json(list(struct_pack(gdid := up, name := coalesce(n.name, 'NULL')) ORDER BY up)) AS entries
    FROM link LEFT JOIN names n ON n.gdid = up GROUP BY down
),
fills AS (
    SELECT up AS gdid, to_json(list(struct_pack(gdid := down, name := coalesce(n.name, 'NULL')) ORDER BY down)) AS entries
    FROM link LEFT JOIN names n ON n.gdid = down GROUP BY up
)
SELECT t.gdid,
       CAST(json_object('data', json_object('gdid', t.gdid, 'name', t.name,
           'upstream', coalesce(u.entries, '[]'::JSON), 'downstream', coalesce(d.entries, '[]'::JSON))) AS VARCHAR) AS json_detail,
       (SELECT day FROM run) AS p_day
FROM names t LEFT JOIN filled_from u ON u.gdid = t.gdid LEFT JOIN fills d ON d.gdid = t.gdid
