-- Registered partitions after registering the latest snapshot day at its standard folder;
-- a day that is already registered keeps its location.
-- Written for DuckDB over the snapshot and registry views.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
)
SELECT p_day, location FROM detail_partition_registry
UNION ALL
SELECT day, '/warehouse/catalog_app.db/resource_detail/p_day=' || day FROM run
WHERE day NOT IN (SELECT p_day FROM detail_partition_registry)
