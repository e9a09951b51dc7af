-- Inverter lists after the feed's serial patches.
WITH p AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS copy FROM site_changes WHERE op = 'patch') WHERE copy = 1
), last AS (
    SELECT site_name, inverter_index, arg_max(inverter_sn, (changed_at, change_id)) AS sn
    FROM p WHERE inverter_sn IS NOT NULL AND inverter_index IS NOT NULL GROUP BY site_name, inverter_index
), per_site AS (
    SELECT site_name, map(list(inverter_index), list(sn)) AS patches FROM last GROUP BY site_name
)
SELECT s.site_name,
       CASE WHEN s.inverters IS NULL OR ps.patches IS NULL THEN s.inverters
            ELSE list_transform(s.inverters, lambda e, i: CASE WHEN map_contains(ps.patches, i - 1)
                 THEN {'name': e.name, 'ip': e.ip, 'dongle_serial': e.dongle_serial, 'inverter_sn': ps.patches[i - 1]} ELSE e END) END AS inverters
FROM sites s LEFT JOIN per_site ps USING (site_name)
