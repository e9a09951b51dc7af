-- Enabled sites with both coordinates.
SELECT site_name, latitude, longitude FROM sites
WHERE enabled AND latitude IS NOT NULL AND longitude IS NOT NULL
