-- The registry snapshot in the current sites schema (already complete here).
SELECT id, site_name, display_name, source_type, enabled, location, latitude, longitude, inverters, sunsynk_plant_id, created_at, updated_at
FROM sites
