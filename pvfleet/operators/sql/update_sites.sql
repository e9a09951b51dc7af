-- Coordinates, location and inverter lists after the feed's updates.
WITH u AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS copy FROM site_changes WHERE op = 'update') WHERE copy = 1
), latest AS (
    SELECT site_name,
        arg_max(location, (changed_at, change_id)) FILTER (WHERE location IS NOT NULL) AS location,
        arg_max(latitude, (changed_at, change_id)) FILTER (WHERE latitude IS NOT NULL) AS latitude,
        arg_max(longitude, (changed_at, change_id)) FILTER (WHERE longitude IS NOT NULL) AS longitude,
        arg_max(inverters, (changed_at, change_id)) FILTER (WHERE inverters IS NOT NULL) AS inverters
    FROM u GROUP BY site_name
)
SELECT s.site_name,
       coalesce(l.location, s.location) AS location,
       coalesce(l.latitude, s.latitude) AS latitude,
       coalesce(l.longitude, s.longitude) AS longitude,
       coalesce(l.inverters, s.inverters) AS inverters,
       (coalesce(l.location, s.location) IS DISTINCT FROM s.location OR coalesce(l.latitude, s.latitude) IS DISTINCT FROM s.latitude
        OR coalesce(l.longitude, s.longitude) IS DISTINCT FROM s.longitude OR coalesce(l.inverters, s.inverters) IS DISTINCT FROM s.inverters) AS changed
FROM sites s LEFT JOIN latest l USING (site_name)
