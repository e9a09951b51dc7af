-- Each enabled cloud site's plant, serials (plant list, else configured) and positional names.
WITH ok AS (SELECT * FROM cloud_plants WHERE status = 200),
lp AS (SELECT site_name, arg_max(body, (fetched_at, body)) AS body FROM ok WHERE endpoint = 'plants' GROUP BY site_name),
li AS (SELECT plant_id, arg_max(body, (fetched_at, body)) AS body FROM ok WHERE endpoint = 'plant_inverters' GROUP BY plant_id),
sp AS (
    SELECT s.site_name, s.inverters,
           CASE WHEN s.sunsynk_plant_id IS NOT NULL AND length(s.sunsynk_plant_id) > 0 THEN s.sunsynk_plant_id
                ELSE try(json_extract_string(lp.body, '$.data.infos[0].id')) END AS plant_id
    FROM (SELECT * FROM sites WHERE enabled AND source_type = 'sunsynk') s LEFT JOIN lp USING (site_name)
), j AS (
    SELECT sp.site_name, sp.plant_id, sp.inverters,
           list_filter(list_transform(try(json_extract(li.body, '$.data.inverters[*]')),
               lambda e: CASE WHEN coalesce(length(e ->> '$.sn'), 0) > 0 THEN e ->> '$.sn'
                              WHEN coalesce(length(e ->> '$.serialNum'), 0) > 0 THEN e ->> '$.serialNum' END),
               lambda x: x IS NOT NULL) AS from_plant
    FROM sp LEFT JOIN li USING (plant_id) WHERE sp.plant_id IS NOT NULL
), serials AS (
    SELECT site_name, plant_id,
           CASE WHEN coalesce(len(from_plant), 0) > 0 THEN from_plant
                ELSE list_filter(list_transform(inverters, lambda e: e.inverter_sn), lambda x: x IS NOT NULL AND length(x) > 0) END AS sns
    FROM j
)
SELECT site_name, plant_id, CAST(pos AS INTEGER) AS position, 'Inverter_' || CAST(pos AS VARCHAR) AS inverter_name, sn AS inverter_sn
FROM (SELECT site_name, plant_id, unnest(sns) AS sn, unnest(generate_series(1, len(sns))) AS pos FROM serials WHERE len(sns) > 0)
