-- The registry plus each valid proposed site; new ids are the registry's largest id plus the change id.
WITH c AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS copy FROM site_changes WHERE op = 'insert') WHERE copy = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY site_name, coalesce(display_name IS NOT NULL AND source_type IN ('deye', 'sunsynk'), false) ORDER BY changed_at, change_id) AS rk,
           site_name IN (SELECT site_name FROM sites) AS exists_already
    FROM c
), valid AS (
    SELECT * FROM ranked
    WHERE display_name IS NOT NULL AND source_type IN ('deye', 'sunsynk') AND NOT exists_already AND rk = 1
)
SELECT id, site_name, display_name, source_type, enabled, location, latitude, longitude, inverters, sunsynk_plant_id, created_at, updated_at
FROM sites
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM sites) + change_id, site_name, display_name, source_type, true, location, latitude, longitude,
       inverters, CAST(NULL AS VARCHAR), changed_at, changed_at
FROM valid
