-- Registered detail partitions whose location is not the standard directory of their day.
-- Written for DuckDB over the registry view.
SELECT p_day, location, '/warehouse/catalog_app.db/resource_detail/p_day=' || p_day AS expected
FROM detail_partition_registry
WHERE location IS DISTINCT FROM '/warehouse/catalog_app.db/resource_detail/p_day=' || p_day
