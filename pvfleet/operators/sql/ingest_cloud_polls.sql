-- Cloud polls of resolved inverters merged into typed readings; rows that cannot be stored are refused.
WITH names AS (
    SELECT site_name, inverter_sn, min(inverter_name) AS inverter_name FROM (WITH ok AS (SELECT * FROM cloud_plants WHERE status = 200),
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
) GROUP BY site_name, inverter_sn
), cadence AS (SELECT * FROM (
WITH r AS (SELECT DISTINCT * FROM cloud_responses),
polls AS (
    SELECT poll_id, max(time) AS time, min(site_name) AS site_name, min(inverter_sn) AS inverter_sn,
           bool_or(status IS NULL OR status NOT IN (200, 404)) AS failed
    FROM r GROUP BY poll_id
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY site_name, inverter_sn ORDER BY time, poll_id) AS poll_number
    FROM polls WHERE NOT failed
), temps AS (
    SELECT poll_id,
           max(v) FILTER (WHERE endpoint = 'dc_temp') AS dc_temp,
           coalesce(max(v) FILTER (WHERE endpoint = 'temp'), max(v) FILTER (WHERE endpoint = 'ac_temp')) AS inverter_temp
    FROM (
        SELECT poll_id, endpoint, CASE WHEN len(vals) > 0 THEN vals[-1] END AS v FROM (
            SELECT poll_id, endpoint,
                   list_filter(list_transform(try(json_extract(body, '$.data.infos[0].records[*].value')),
                                              lambda x: TRY_CAST(x ->> '$' AS DOUBLE)), lambda x: x > 0) AS vals
            FROM (SELECT DISTINCT * FROM cloud_responses WHERE status = 200 AND endpoint IN ('dc_temp', 'temp', 'ac_temp'))
        )
    ) GROUP BY poll_id
)
SELECT n.poll_id, n.site_name, n.inverter_sn, n.time, n.poll_number,
       (n.poll_number - 1) % 5 = 0 AS temp_poll,
       CASE WHEN (n.poll_number - 1) % 5 = 0 THEN t.dc_temp END AS dc_temp,
       CASE WHEN (n.poll_number - 1) % 5 = 0 THEN t.inverter_temp END AS inverter_temp
FROM numbered n LEFT JOIN temps t USING (poll_id)
)), r AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN json_extract(CASE WHEN json_valid(body) THEN body END, '$.data') END AS data
    FROM (SELECT DISTINCT * FROM cloud_responses)
), polls AS (
    SELECT poll_id, max(time) AS time, min(site_name) AS site_name, min(inverter_sn) AS inverter_sn,
           bool_or(status IS NULL OR status NOT IN (200, 404)) AS failed,
           max(CASE WHEN endpoint = 'flow' AND data IS NOT NULL AND json_type(data) <> 'NULL' THEN CAST(data AS VARCHAR) END) AS p_flow,
           max(CASE WHEN endpoint = 'input' AND data IS NOT NULL AND json_type(data) <> 'NULL' THEN CAST(data AS VARCHAR) END) AS p_input,
           max(CASE WHEN endpoint = 'battery' AND data IS NOT NULL AND json_type(data) <> 'NULL' THEN CAST(data AS VARCHAR) END) AS p_battery,
           max(CASE WHEN endpoint = 'grid' AND data IS NOT NULL AND json_type(data) <> 'NULL' THEN CAST(data AS VARCHAR) END) AS p_grid,
           max(CASE WHEN endpoint = 'load' AND data IS NOT NULL AND json_type(data) <> 'NULL' THEN CAST(data AS VARCHAR) END) AS p_load,
           sum(elapsed_ms) AS elapsed_ms
    FROM r GROUP BY poll_id
), kept AS (
    SELECT p.*, n.inverter_name, c.dc_temp AS c_dc_temp, c.inverter_temp AS c_inverter_temp,
           (CASE WHEN p_flow IS NOT NULL AND json_type(CAST(p_flow AS JSON)) = 'OBJECT' AND CAST(p_flow AS JSON) <> '{}' THEN CAST(p_flow AS JSON) END) AS flow, (CASE WHEN p_input IS NOT NULL AND json_type(CAST(p_input AS JSON)) = 'OBJECT' AND CAST(p_input AS JSON) <> '{}' THEN CAST(p_input AS JSON) END) AS inp, (CASE WHEN p_battery IS NOT NULL AND json_type(CAST(p_battery AS JSON)) = 'OBJECT' AND CAST(p_battery AS JSON) <> '{}' THEN CAST(p_battery AS JSON) END) AS bat,
           (CASE WHEN p_grid IS NOT NULL AND json_type(CAST(p_grid AS JSON)) = 'OBJECT' AND CAST(p_grid AS JSON) <> '{}' THEN CAST(p_grid AS JSON) END) AS grd, (CASE WHEN p_load IS NOT NULL AND json_type(CAST(p_load AS JSON)) = 'OBJECT' AND CAST(p_load AS JSON) <> '{}' THEN CAST(p_load AS JSON) END) AS ld
    FROM polls p JOIN names n ON p.site_name = n.site_name AND p.inverter_sn = n.inverter_sn
    LEFT JOIN cadence c ON c.poll_id = p.poll_id
    WHERE NOT p.failed
), merged AS (
    SELECT *,
           (CASE WHEN json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)[-1] END), '$.vpv') IS NULL THEN NULL WHEN json_type(json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)[-1] END), '$.vpv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)[-1] END), '$.vpv')) = 'VARCHAR' THEN TRY_CAST(json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)[-1] END), '$.vpv') ->> '$' AS DOUBLE) WHEN json_type(json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)[-1] END), '$.vpv')) = 'BOOLEAN' THEN CASE WHEN json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)[-1] END), '$.vpv') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) AS m_pv1_voltage,
           (CASE WHEN json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)[-1] END), '$.ipv') IS NULL THEN NULL WHEN json_type(json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)[-1] END), '$.ipv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)[-1] END), '$.ipv')) = 'VARCHAR' THEN TRY_CAST(json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)[-1] END), '$.ipv') ->> '$' AS DOUBLE) WHEN json_type(json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)[-1] END), '$.ipv')) = 'BOOLEAN' THEN CASE WHEN json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1)[-1] END), '$.ipv') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) AS m_pv1_current,
           (CASE WHEN len(list_filter(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1), lambda e: (CASE WHEN json_extract(e, '$.ppv') IS NULL THEN false WHEN json_type(json_extract(e, '$.ppv')) = 'NULL' THEN false WHEN json_type(json_extract(e, '$.ppv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(e, '$.ppv') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(e, '$.ppv')) = 'VARCHAR' THEN length(json_extract(e, '$.ppv') ->> '$') > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'BOOLEAN' THEN json_extract(e, '$.ppv') ->> '$' = 'true' WHEN json_type(json_extract(e, '$.ppv')) = 'ARRAY' THEN json_array_length(json_extract(e, '$.ppv')) > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'OBJECT' THEN CAST(json_extract(e, '$.ppv') AS VARCHAR) <> '{}' ELSE true END))) > 0 THEN (CASE WHEN json_extract(list_filter(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1), lambda e: (CASE WHEN json_extract(e, '$.ppv') IS NULL THEN false WHEN json_type(json_extract(e, '$.ppv')) = 'NULL' THEN false WHEN json_type(json_extract(e, '$.ppv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(e, '$.ppv') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(e, '$.ppv')) = 'VARCHAR' THEN length(json_extract(e, '$.ppv') ->> '$') > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'BOOLEAN' THEN json_extract(e, '$.ppv') ->> '$' = 'true' WHEN json_type(json_extract(e, '$.ppv')) = 'ARRAY' THEN json_array_length(json_extract(e, '$.ppv')) > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'OBJECT' THEN CAST(json_extract(e, '$.ppv') AS VARCHAR) <> '{}' ELSE true END))[-1], '$.ppv') IS NULL THEN NULL WHEN json_type(json_extract(list_filter(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1), lambda e: (CASE WHEN json_extract(e, '$.ppv') IS NULL THEN false WHEN json_type(json_extract(e, '$.ppv')) = 'NULL' THEN false WHEN json_type(json_extract(e, '$.ppv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(e, '$.ppv') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(e, '$.ppv')) = 'VARCHAR' THEN length(json_extract(e, '$.ppv') ->> '$') > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'BOOLEAN' THEN json_extract(e, '$.ppv') ->> '$' = 'true' WHEN json_type(json_extract(e, '$.ppv')) = 'ARRAY' THEN json_array_length(json_extract(e, '$.ppv')) > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'OBJECT' THEN CAST(json_extract(e, '$.ppv') AS VARCHAR) <> '{}' ELSE true END))[-1], '$.ppv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(list_filter(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1), lambda e: (CASE WHEN json_extract(e, '$.ppv') IS NULL THEN false WHEN json_type(json_extract(e, '$.ppv')) = 'NULL' THEN false WHEN json_type(json_extract(e, '$.ppv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(e, '$.ppv') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(e, '$.ppv')) = 'VARCHAR' THEN length(json_extract(e, '$.ppv') ->> '$') > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'BOOLEAN' THEN json_extract(e, '$.ppv') ->> '$' = 'true' WHEN json_type(json_extract(e, '$.ppv')) = 'ARRAY' THEN json_array_length(json_extract(e, '$.ppv')) > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'OBJECT' THEN CAST(json_extract(e, '$.ppv') AS VARCHAR) <> '{}' ELSE true END))[-1], '$.ppv')) = 'VARCHAR' THEN TRY_CAST(json_extract(list_filter(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1), lambda e: (CASE WHEN json_extract(e, '$.ppv') IS NULL THEN false WHEN json_type(json_extract(e, '$.ppv')) = 'NULL' THEN false WHEN json_type(json_extract(e, '$.ppv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(e, '$.ppv') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(e, '$.ppv')) = 'VARCHAR' THEN length(json_extract(e, '$.ppv') ->> '$') > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'BOOLEAN' THEN json_extract(e, '$.ppv') ->> '$' = 'true' WHEN json_type(json_extract(e, '$.ppv')) = 'ARRAY' THEN json_array_length(json_extract(e, '$.ppv')) > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'OBJECT' THEN CAST(json_extract(e, '$.ppv') AS VARCHAR) <> '{}' ELSE true END))[-1], '$.ppv') ->> '$' AS DOUBLE) WHEN json_type(json_extract(list_filter(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1), lambda e: (CASE WHEN json_extract(e, '$.ppv') IS NULL THEN false WHEN json_type(json_extract(e, '$.ppv')) = 'NULL' THEN false WHEN json_type(json_extract(e, '$.ppv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(e, '$.ppv') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(e, '$.ppv')) = 'VARCHAR' THEN length(json_extract(e, '$.ppv') ->> '$') > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'BOOLEAN' THEN json_extract(e, '$.ppv') ->> '$' = 'true' WHEN json_type(json_extract(e, '$.ppv')) = 'ARRAY' THEN json_array_length(json_extract(e, '$.ppv')) > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'OBJECT' THEN CAST(json_extract(e, '$.ppv') AS VARCHAR) <> '{}' ELSE true END))[-1], '$.ppv')) = 'BOOLEAN' THEN CASE WHEN json_extract(list_filter(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 1), lambda e: (CASE WHEN json_extract(e, '$.ppv') IS NULL THEN false WHEN json_type(json_extract(e, '$.ppv')) = 'NULL' THEN false WHEN json_type(json_extract(e, '$.ppv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(e, '$.ppv') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(e, '$.ppv')) = 'VARCHAR' THEN length(json_extract(e, '$.ppv') ->> '$') > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'BOOLEAN' THEN json_extract(e, '$.ppv') ->> '$' = 'true' WHEN json_type(json_extract(e, '$.ppv')) = 'ARRAY' THEN json_array_length(json_extract(e, '$.ppv')) > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'OBJECT' THEN CAST(json_extract(e, '$.ppv') AS VARCHAR) <> '{}' ELSE true END))[-1], '$.ppv') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) ELSE (CASE WHEN json_extract(json_extract(flow, '$.pv[0]'), '$.power') IS NULL THEN NULL WHEN json_type(json_extract(json_extract(flow, '$.pv[0]'), '$.power')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(json_extract(flow, '$.pv[0]'), '$.power')) = 'VARCHAR' THEN TRY_CAST(json_extract(json_extract(flow, '$.pv[0]'), '$.power') ->> '$' AS DOUBLE) WHEN json_type(json_extract(json_extract(flow, '$.pv[0]'), '$.power')) = 'BOOLEAN' THEN CASE WHEN json_extract(json_extract(flow, '$.pv[0]'), '$.power') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) END) AS m_pv1_power,
           (CASE WHEN json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)[-1] END), '$.vpv') IS NULL THEN NULL WHEN json_type(json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)[-1] END), '$.vpv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)[-1] END), '$.vpv')) = 'VARCHAR' THEN TRY_CAST(json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)[-1] END), '$.vpv') ->> '$' AS DOUBLE) WHEN json_type(json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)[-1] END), '$.vpv')) = 'BOOLEAN' THEN CASE WHEN json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)[-1] END), '$.vpv') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) AS m_pv2_voltage,
           (CASE WHEN json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)[-1] END), '$.ipv') IS NULL THEN NULL WHEN json_type(json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)[-1] END), '$.ipv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)[-1] END), '$.ipv')) = 'VARCHAR' THEN TRY_CAST(json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)[-1] END), '$.ipv') ->> '$' AS DOUBLE) WHEN json_type(json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)[-1] END), '$.ipv')) = 'BOOLEAN' THEN CASE WHEN json_extract((CASE WHEN len(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)) > 0 THEN list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2)[-1] END), '$.ipv') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) AS m_pv2_current,
           (CASE WHEN len(list_filter(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2), lambda e: (CASE WHEN json_extract(e, '$.ppv') IS NULL THEN false WHEN json_type(json_extract(e, '$.ppv')) = 'NULL' THEN false WHEN json_type(json_extract(e, '$.ppv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(e, '$.ppv') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(e, '$.ppv')) = 'VARCHAR' THEN length(json_extract(e, '$.ppv') ->> '$') > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'BOOLEAN' THEN json_extract(e, '$.ppv') ->> '$' = 'true' WHEN json_type(json_extract(e, '$.ppv')) = 'ARRAY' THEN json_array_length(json_extract(e, '$.ppv')) > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'OBJECT' THEN CAST(json_extract(e, '$.ppv') AS VARCHAR) <> '{}' ELSE true END))) > 0 THEN (CASE WHEN json_extract(list_filter(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2), lambda e: (CASE WHEN json_extract(e, '$.ppv') IS NULL THEN false WHEN json_type(json_extract(e, '$.ppv')) = 'NULL' THEN false WHEN json_type(json_extract(e, '$.ppv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(e, '$.ppv') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(e, '$.ppv')) = 'VARCHAR' THEN length(json_extract(e, '$.ppv') ->> '$') > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'BOOLEAN' THEN json_extract(e, '$.ppv') ->> '$' = 'true' WHEN json_type(json_extract(e, '$.ppv')) = 'ARRAY' THEN json_array_length(json_extract(e, '$.ppv')) > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'OBJECT' THEN CAST(json_extract(e, '$.ppv') AS VARCHAR) <> '{}' ELSE true END))[-1], '$.ppv') IS NULL THEN NULL WHEN json_type(json_extract(list_filter(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2), lambda e: (CASE WHEN json_extract(e, '$.ppv') IS NULL THEN false WHEN json_type(json_extract(e, '$.ppv')) = 'NULL' THEN false WHEN json_type(json_extract(e, '$.ppv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(e, '$.ppv') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(e, '$.ppv')) = 'VARCHAR' THEN length(json_extract(e, '$.ppv') ->> '$') > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'BOOLEAN' THEN json_extract(e, '$.ppv') ->> '$' = 'true' WHEN json_type(json_extract(e, '$.ppv')) = 'ARRAY' THEN json_array_length(json_extract(e, '$.ppv')) > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'OBJECT' THEN CAST(json_extract(e, '$.ppv') AS VARCHAR) <> '{}' ELSE true END))[-1], '$.ppv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(list_filter(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2), lambda e: (CASE WHEN json_extract(e, '$.ppv') IS NULL THEN false WHEN json_type(json_extract(e, '$.ppv')) = 'NULL' THEN false WHEN json_type(json_extract(e, '$.ppv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(e, '$.ppv') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(e, '$.ppv')) = 'VARCHAR' THEN length(json_extract(e, '$.ppv') ->> '$') > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'BOOLEAN' THEN json_extract(e, '$.ppv') ->> '$' = 'true' WHEN json_type(json_extract(e, '$.ppv')) = 'ARRAY' THEN json_array_length(json_extract(e, '$.ppv')) > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'OBJECT' THEN CAST(json_extract(e, '$.ppv') AS VARCHAR) <> '{}' ELSE true END))[-1], '$.ppv')) = 'VARCHAR' THEN TRY_CAST(json_extract(list_filter(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2), lambda e: (CASE WHEN json_extract(e, '$.ppv') IS NULL THEN false WHEN json_type(json_extract(e, '$.ppv')) = 'NULL' THEN false WHEN json_type(json_extract(e, '$.ppv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(e, '$.ppv') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(e, '$.ppv')) = 'VARCHAR' THEN length(json_extract(e, '$.ppv') ->> '$') > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'BOOLEAN' THEN json_extract(e, '$.ppv') ->> '$' = 'true' WHEN json_type(json_extract(e, '$.ppv')) = 'ARRAY' THEN json_array_length(json_extract(e, '$.ppv')) > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'OBJECT' THEN CAST(json_extract(e, '$.ppv') AS VARCHAR) <> '{}' ELSE true END))[-1], '$.ppv') ->> '$' AS DOUBLE) WHEN json_type(json_extract(list_filter(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2), lambda e: (CASE WHEN json_extract(e, '$.ppv') IS NULL THEN false WHEN json_type(json_extract(e, '$.ppv')) = 'NULL' THEN false WHEN json_type(json_extract(e, '$.ppv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(e, '$.ppv') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(e, '$.ppv')) = 'VARCHAR' THEN length(json_extract(e, '$.ppv') ->> '$') > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'BOOLEAN' THEN json_extract(e, '$.ppv') ->> '$' = 'true' WHEN json_type(json_extract(e, '$.ppv')) = 'ARRAY' THEN json_array_length(json_extract(e, '$.ppv')) > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'OBJECT' THEN CAST(json_extract(e, '$.ppv') AS VARCHAR) <> '{}' ELSE true END))[-1], '$.ppv')) = 'BOOLEAN' THEN CASE WHEN json_extract(list_filter(list_filter(coalesce(json_extract(inp, '$.pvIV[*]'), []), lambda e: json_type(json_extract(e, '$.pvNo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(e, '$.pvNo') ->> '$' AS DOUBLE) = 2), lambda e: (CASE WHEN json_extract(e, '$.ppv') IS NULL THEN false WHEN json_type(json_extract(e, '$.ppv')) = 'NULL' THEN false WHEN json_type(json_extract(e, '$.ppv')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(e, '$.ppv') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(e, '$.ppv')) = 'VARCHAR' THEN length(json_extract(e, '$.ppv') ->> '$') > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'BOOLEAN' THEN json_extract(e, '$.ppv') ->> '$' = 'true' WHEN json_type(json_extract(e, '$.ppv')) = 'ARRAY' THEN json_array_length(json_extract(e, '$.ppv')) > 0 WHEN json_type(json_extract(e, '$.ppv')) = 'OBJECT' THEN CAST(json_extract(e, '$.ppv') AS VARCHAR) <> '{}' ELSE true END))[-1], '$.ppv') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) ELSE (CASE WHEN json_extract(json_extract(flow, '$.pv[1]'), '$.power') IS NULL THEN NULL WHEN json_type(json_extract(json_extract(flow, '$.pv[1]'), '$.power')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(json_extract(flow, '$.pv[1]'), '$.power')) = 'VARCHAR' THEN TRY_CAST(json_extract(json_extract(flow, '$.pv[1]'), '$.power') ->> '$' AS DOUBLE) WHEN json_type(json_extract(json_extract(flow, '$.pv[1]'), '$.power')) = 'BOOLEAN' THEN CASE WHEN json_extract(json_extract(flow, '$.pv[1]'), '$.power') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) END) AS m_pv2_power,
           (CASE WHEN json_extract(bat, '$.voltage') IS NULL THEN NULL WHEN json_type(json_extract(bat, '$.voltage')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(bat, '$.voltage')) = 'VARCHAR' THEN TRY_CAST(json_extract(bat, '$.voltage') ->> '$' AS DOUBLE) WHEN json_type(json_extract(bat, '$.voltage')) = 'BOOLEAN' THEN CASE WHEN json_extract(bat, '$.voltage') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) AS m_battery_voltage,
           (CASE WHEN json_extract(bat, '$.current') IS NULL THEN NULL WHEN json_type(json_extract(bat, '$.current')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(bat, '$.current')) = 'VARCHAR' THEN TRY_CAST(json_extract(bat, '$.current') ->> '$' AS DOUBLE) WHEN json_type(json_extract(bat, '$.current')) = 'BOOLEAN' THEN CASE WHEN json_extract(bat, '$.current') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) AS m_battery_current,
           coalesce((CASE WHEN json_extract(flow, '$.battPower') IS NULL THEN NULL WHEN json_type(json_extract(flow, '$.battPower')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(flow, '$.battPower')) = 'VARCHAR' THEN TRY_CAST(json_extract(flow, '$.battPower') ->> '$' AS DOUBLE) WHEN json_type(json_extract(flow, '$.battPower')) = 'BOOLEAN' THEN CASE WHEN json_extract(flow, '$.battPower') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END), (CASE WHEN json_extract(bat, '$.power') IS NULL THEN NULL WHEN json_type(json_extract(bat, '$.power')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(bat, '$.power')) = 'VARCHAR' THEN TRY_CAST(json_extract(bat, '$.power') ->> '$' AS DOUBLE) WHEN json_type(json_extract(bat, '$.power')) = 'BOOLEAN' THEN CASE WHEN json_extract(bat, '$.power') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END)) AS m_battery_power,
           coalesce((CASE WHEN json_extract(flow, '$.soc') IS NULL THEN NULL WHEN json_type(json_extract(flow, '$.soc')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(flow, '$.soc')) = 'VARCHAR' THEN TRY_CAST(json_extract(flow, '$.soc') ->> '$' AS DOUBLE) WHEN json_type(json_extract(flow, '$.soc')) = 'BOOLEAN' THEN CASE WHEN json_extract(flow, '$.soc') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END), (CASE WHEN (CASE WHEN (CASE WHEN json_extract(bat, '$.soc') IS NULL THEN false WHEN json_type(json_extract(bat, '$.soc')) = 'NULL' THEN false WHEN json_type(json_extract(bat, '$.soc')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(bat, '$.soc') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(bat, '$.soc')) = 'VARCHAR' THEN length(json_extract(bat, '$.soc') ->> '$') > 0 WHEN json_type(json_extract(bat, '$.soc')) = 'BOOLEAN' THEN json_extract(bat, '$.soc') ->> '$' = 'true' WHEN json_type(json_extract(bat, '$.soc')) = 'ARRAY' THEN json_array_length(json_extract(bat, '$.soc')) > 0 WHEN json_type(json_extract(bat, '$.soc')) = 'OBJECT' THEN CAST(json_extract(bat, '$.soc') AS VARCHAR) <> '{}' ELSE true END) THEN json_extract(bat, '$.soc') ELSE json_extract(bat, '$.bmsSoc') END) IS NULL THEN NULL WHEN json_type((CASE WHEN (CASE WHEN json_extract(bat, '$.soc') IS NULL THEN false WHEN json_type(json_extract(bat, '$.soc')) = 'NULL' THEN false WHEN json_type(json_extract(bat, '$.soc')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(bat, '$.soc') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(bat, '$.soc')) = 'VARCHAR' THEN length(json_extract(bat, '$.soc') ->> '$') > 0 WHEN json_type(json_extract(bat, '$.soc')) = 'BOOLEAN' THEN json_extract(bat, '$.soc') ->> '$' = 'true' WHEN json_type(json_extract(bat, '$.soc')) = 'ARRAY' THEN json_array_length(json_extract(bat, '$.soc')) > 0 WHEN json_type(json_extract(bat, '$.soc')) = 'OBJECT' THEN CAST(json_extract(bat, '$.soc') AS VARCHAR) <> '{}' ELSE true END) THEN json_extract(bat, '$.soc') ELSE json_extract(bat, '$.bmsSoc') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type((CASE WHEN (CASE WHEN json_extract(bat, '$.soc') IS NULL THEN false WHEN json_type(json_extract(bat, '$.soc')) = 'NULL' THEN false WHEN json_type(json_extract(bat, '$.soc')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(bat, '$.soc') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(bat, '$.soc')) = 'VARCHAR' THEN length(json_extract(bat, '$.soc') ->> '$') > 0 WHEN json_type(json_extract(bat, '$.soc')) = 'BOOLEAN' THEN json_extract(bat, '$.soc') ->> '$' = 'true' WHEN json_type(json_extract(bat, '$.soc')) = 'ARRAY' THEN json_array_length(json_extract(bat, '$.soc')) > 0 WHEN json_type(json_extract(bat, '$.soc')) = 'OBJECT' THEN CAST(json_extract(bat, '$.soc') AS VARCHAR) <> '{}' ELSE true END) THEN json_extract(bat, '$.soc') ELSE json_extract(bat, '$.bmsSoc') END)) = 'VARCHAR' THEN TRY_CAST((CASE WHEN (CASE WHEN json_extract(bat, '$.soc') IS NULL THEN false WHEN json_type(json_extract(bat, '$.soc')) = 'NULL' THEN false WHEN json_type(json_extract(bat, '$.soc')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(bat, '$.soc') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(bat, '$.soc')) = 'VARCHAR' THEN length(json_extract(bat, '$.soc') ->> '$') > 0 WHEN json_type(json_extract(bat, '$.soc')) = 'BOOLEAN' THEN json_extract(bat, '$.soc') ->> '$' = 'true' WHEN json_type(json_extract(bat, '$.soc')) = 'ARRAY' THEN json_array_length(json_extract(bat, '$.soc')) > 0 WHEN json_type(json_extract(bat, '$.soc')) = 'OBJECT' THEN CAST(json_extract(bat, '$.soc') AS VARCHAR) <> '{}' ELSE true END) THEN json_extract(bat, '$.soc') ELSE json_extract(bat, '$.bmsSoc') END) ->> '$' AS DOUBLE) WHEN json_type((CASE WHEN (CASE WHEN json_extract(bat, '$.soc') IS NULL THEN false WHEN json_type(json_extract(bat, '$.soc')) = 'NULL' THEN false WHEN json_type(json_extract(bat, '$.soc')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(bat, '$.soc') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(bat, '$.soc')) = 'VARCHAR' THEN length(json_extract(bat, '$.soc') ->> '$') > 0 WHEN json_type(json_extract(bat, '$.soc')) = 'BOOLEAN' THEN json_extract(bat, '$.soc') ->> '$' = 'true' WHEN json_type(json_extract(bat, '$.soc')) = 'ARRAY' THEN json_array_length(json_extract(bat, '$.soc')) > 0 WHEN json_type(json_extract(bat, '$.soc')) = 'OBJECT' THEN CAST(json_extract(bat, '$.soc') AS VARCHAR) <> '{}' ELSE true END) THEN json_extract(bat, '$.soc') ELSE json_extract(bat, '$.bmsSoc') END)) = 'BOOLEAN' THEN CASE WHEN (CASE WHEN (CASE WHEN json_extract(bat, '$.soc') IS NULL THEN false WHEN json_type(json_extract(bat, '$.soc')) = 'NULL' THEN false WHEN json_type(json_extract(bat, '$.soc')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(bat, '$.soc') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(bat, '$.soc')) = 'VARCHAR' THEN length(json_extract(bat, '$.soc') ->> '$') > 0 WHEN json_type(json_extract(bat, '$.soc')) = 'BOOLEAN' THEN json_extract(bat, '$.soc') ->> '$' = 'true' WHEN json_type(json_extract(bat, '$.soc')) = 'ARRAY' THEN json_array_length(json_extract(bat, '$.soc')) > 0 WHEN json_type(json_extract(bat, '$.soc')) = 'OBJECT' THEN CAST(json_extract(bat, '$.soc') AS VARCHAR) <> '{}' ELSE true END) THEN json_extract(bat, '$.soc') ELSE json_extract(bat, '$.bmsSoc') END) ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END)) AS m_battery_soc,
           (CASE WHEN json_extract(bat, '$.temp') IS NULL THEN NULL WHEN json_type(json_extract(bat, '$.temp')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(bat, '$.temp')) = 'VARCHAR' THEN TRY_CAST(json_extract(bat, '$.temp') ->> '$' AS DOUBLE) WHEN json_type(json_extract(bat, '$.temp')) = 'BOOLEAN' THEN CASE WHEN json_extract(bat, '$.temp') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) AS m_battery_temp,
           (CASE WHEN json_extract(json_extract(grd, '$.vip[0]'), '$.volt') IS NULL THEN NULL WHEN json_type(json_extract(json_extract(grd, '$.vip[0]'), '$.volt')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(json_extract(grd, '$.vip[0]'), '$.volt')) = 'VARCHAR' THEN TRY_CAST(json_extract(json_extract(grd, '$.vip[0]'), '$.volt') ->> '$' AS DOUBLE) WHEN json_type(json_extract(json_extract(grd, '$.vip[0]'), '$.volt')) = 'BOOLEAN' THEN CASE WHEN json_extract(json_extract(grd, '$.vip[0]'), '$.volt') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) AS m_grid_voltage,
           (CASE WHEN json_extract(grd, '$.fac') IS NULL THEN NULL WHEN json_type(json_extract(grd, '$.fac')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(grd, '$.fac')) = 'VARCHAR' THEN TRY_CAST(json_extract(grd, '$.fac') ->> '$' AS DOUBLE) WHEN json_type(json_extract(grd, '$.fac')) = 'BOOLEAN' THEN CASE WHEN json_extract(grd, '$.fac') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) AS m_grid_frequency,
           coalesce((CASE WHEN json_extract(flow, '$.gridOrMeterPower') IS NULL THEN NULL WHEN json_type(json_extract(flow, '$.gridOrMeterPower')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(flow, '$.gridOrMeterPower')) = 'VARCHAR' THEN TRY_CAST(json_extract(flow, '$.gridOrMeterPower') ->> '$' AS DOUBLE) WHEN json_type(json_extract(flow, '$.gridOrMeterPower')) = 'BOOLEAN' THEN CASE WHEN json_extract(flow, '$.gridOrMeterPower') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END), (CASE WHEN json_extract(json_extract(grd, '$.vip[0]'), '$.power') IS NULL THEN NULL WHEN json_type(json_extract(json_extract(grd, '$.vip[0]'), '$.power')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(json_extract(grd, '$.vip[0]'), '$.power')) = 'VARCHAR' THEN TRY_CAST(json_extract(json_extract(grd, '$.vip[0]'), '$.power') ->> '$' AS DOUBLE) WHEN json_type(json_extract(json_extract(grd, '$.vip[0]'), '$.power')) = 'BOOLEAN' THEN CASE WHEN json_extract(json_extract(grd, '$.vip[0]'), '$.power') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END)) AS m_grid_power,
           (CASE WHEN json_extract(json_extract(grd, '$.vip[0]'), '$.current') IS NULL THEN NULL WHEN json_type(json_extract(json_extract(grd, '$.vip[0]'), '$.current')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(json_extract(grd, '$.vip[0]'), '$.current')) = 'VARCHAR' THEN TRY_CAST(json_extract(json_extract(grd, '$.vip[0]'), '$.current') ->> '$' AS DOUBLE) WHEN json_type(json_extract(json_extract(grd, '$.vip[0]'), '$.current')) = 'BOOLEAN' THEN CASE WHEN json_extract(json_extract(grd, '$.vip[0]'), '$.current') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) AS m_grid_current,
           (CASE WHEN ld IS NOT NULL THEN (CASE WHEN (CASE WHEN (CASE WHEN json_extract(ld, '$.totalPower') IS NULL THEN false WHEN json_type(json_extract(ld, '$.totalPower')) = 'NULL' THEN false WHEN json_type(json_extract(ld, '$.totalPower')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(ld, '$.totalPower') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(ld, '$.totalPower')) = 'VARCHAR' THEN length(json_extract(ld, '$.totalPower') ->> '$') > 0 WHEN json_type(json_extract(ld, '$.totalPower')) = 'BOOLEAN' THEN json_extract(ld, '$.totalPower') ->> '$' = 'true' WHEN json_type(json_extract(ld, '$.totalPower')) = 'ARRAY' THEN json_array_length(json_extract(ld, '$.totalPower')) > 0 WHEN json_type(json_extract(ld, '$.totalPower')) = 'OBJECT' THEN CAST(json_extract(ld, '$.totalPower') AS VARCHAR) <> '{}' ELSE true END) THEN json_extract(ld, '$.totalPower') ELSE json_extract(ld, '$.upsPowerTotal') END) IS NULL THEN NULL WHEN json_type((CASE WHEN (CASE WHEN json_extract(ld, '$.totalPower') IS NULL THEN false WHEN json_type(json_extract(ld, '$.totalPower')) = 'NULL' THEN false WHEN json_type(json_extract(ld, '$.totalPower')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(ld, '$.totalPower') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(ld, '$.totalPower')) = 'VARCHAR' THEN length(json_extract(ld, '$.totalPower') ->> '$') > 0 WHEN json_type(json_extract(ld, '$.totalPower')) = 'BOOLEAN' THEN json_extract(ld, '$.totalPower') ->> '$' = 'true' WHEN json_type(json_extract(ld, '$.totalPower')) = 'ARRAY' THEN json_array_length(json_extract(ld, '$.totalPower')) > 0 WHEN json_type(json_extract(ld, '$.totalPower')) = 'OBJECT' THEN CAST(json_extract(ld, '$.totalPower') AS VARCHAR) <> '{}' ELSE true END) THEN json_extract(ld, '$.totalPower') ELSE json_extract(ld, '$.upsPowerTotal') END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type((CASE WHEN (CASE WHEN json_extract(ld, '$.totalPower') IS NULL THEN false WHEN json_type(json_extract(ld, '$.totalPower')) = 'NULL' THEN false WHEN json_type(json_extract(ld, '$.totalPower')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(ld, '$.totalPower') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(ld, '$.totalPower')) = 'VARCHAR' THEN length(json_extract(ld, '$.totalPower') ->> '$') > 0 WHEN json_type(json_extract(ld, '$.totalPower')) = 'BOOLEAN' THEN json_extract(ld, '$.totalPower') ->> '$' = 'true' WHEN json_type(json_extract(ld, '$.totalPower')) = 'ARRAY' THEN json_array_length(json_extract(ld, '$.totalPower')) > 0 WHEN json_type(json_extract(ld, '$.totalPower')) = 'OBJECT' THEN CAST(json_extract(ld, '$.totalPower') AS VARCHAR) <> '{}' ELSE true END) THEN json_extract(ld, '$.totalPower') ELSE json_extract(ld, '$.upsPowerTotal') END)) = 'VARCHAR' THEN TRY_CAST((CASE WHEN (CASE WHEN json_extract(ld, '$.totalPower') IS NULL THEN false WHEN json_type(json_extract(ld, '$.totalPower')) = 'NULL' THEN false WHEN json_type(json_extract(ld, '$.totalPower')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(ld, '$.totalPower') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(ld, '$.totalPower')) = 'VARCHAR' THEN length(json_extract(ld, '$.totalPower') ->> '$') > 0 WHEN json_type(json_extract(ld, '$.totalPower')) = 'BOOLEAN' THEN json_extract(ld, '$.totalPower') ->> '$' = 'true' WHEN json_type(json_extract(ld, '$.totalPower')) = 'ARRAY' THEN json_array_length(json_extract(ld, '$.totalPower')) > 0 WHEN json_type(json_extract(ld, '$.totalPower')) = 'OBJECT' THEN CAST(json_extract(ld, '$.totalPower') AS VARCHAR) <> '{}' ELSE true END) THEN json_extract(ld, '$.totalPower') ELSE json_extract(ld, '$.upsPowerTotal') END) ->> '$' AS DOUBLE) WHEN json_type((CASE WHEN (CASE WHEN json_extract(ld, '$.totalPower') IS NULL THEN false WHEN json_type(json_extract(ld, '$.totalPower')) = 'NULL' THEN false WHEN json_type(json_extract(ld, '$.totalPower')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(ld, '$.totalPower') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(ld, '$.totalPower')) = 'VARCHAR' THEN length(json_extract(ld, '$.totalPower') ->> '$') > 0 WHEN json_type(json_extract(ld, '$.totalPower')) = 'BOOLEAN' THEN json_extract(ld, '$.totalPower') ->> '$' = 'true' WHEN json_type(json_extract(ld, '$.totalPower')) = 'ARRAY' THEN json_array_length(json_extract(ld, '$.totalPower')) > 0 WHEN json_type(json_extract(ld, '$.totalPower')) = 'OBJECT' THEN CAST(json_extract(ld, '$.totalPower') AS VARCHAR) <> '{}' ELSE true END) THEN json_extract(ld, '$.totalPower') ELSE json_extract(ld, '$.upsPowerTotal') END)) = 'BOOLEAN' THEN CASE WHEN (CASE WHEN (CASE WHEN json_extract(ld, '$.totalPower') IS NULL THEN false WHEN json_type(json_extract(ld, '$.totalPower')) = 'NULL' THEN false WHEN json_type(json_extract(ld, '$.totalPower')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(ld, '$.totalPower') ->> '$' AS DOUBLE) <> 0, true) WHEN json_type(json_extract(ld, '$.totalPower')) = 'VARCHAR' THEN length(json_extract(ld, '$.totalPower') ->> '$') > 0 WHEN json_type(json_extract(ld, '$.totalPower')) = 'BOOLEAN' THEN json_extract(ld, '$.totalPower') ->> '$' = 'true' WHEN json_type(json_extract(ld, '$.totalPower')) = 'ARRAY' THEN json_array_length(json_extract(ld, '$.totalPower')) > 0 WHEN json_type(json_extract(ld, '$.totalPower')) = 'OBJECT' THEN CAST(json_extract(ld, '$.totalPower') AS VARCHAR) <> '{}' ELSE true END) THEN json_extract(ld, '$.totalPower') ELSE json_extract(ld, '$.upsPowerTotal') END) ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) ELSE (CASE WHEN json_extract(flow, '$.loadOrEpsPower') IS NULL THEN NULL WHEN json_type(json_extract(flow, '$.loadOrEpsPower')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(flow, '$.loadOrEpsPower')) = 'VARCHAR' THEN TRY_CAST(json_extract(flow, '$.loadOrEpsPower') ->> '$' AS DOUBLE) WHEN json_type(json_extract(flow, '$.loadOrEpsPower')) = 'BOOLEAN' THEN CASE WHEN json_extract(flow, '$.loadOrEpsPower') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) END) AS m_load_power,
           (CASE WHEN json_extract(json_extract(ld, '$.vip[0]'), '$.volt') IS NULL THEN NULL WHEN json_type(json_extract(json_extract(ld, '$.vip[0]'), '$.volt')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(json_extract(ld, '$.vip[0]'), '$.volt')) = 'VARCHAR' THEN TRY_CAST(json_extract(json_extract(ld, '$.vip[0]'), '$.volt') ->> '$' AS DOUBLE) WHEN json_type(json_extract(json_extract(ld, '$.vip[0]'), '$.volt')) = 'BOOLEAN' THEN CASE WHEN json_extract(json_extract(ld, '$.vip[0]'), '$.volt') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) AS m_load_voltage,
           c_inverter_temp AS m_inverter_temp,
           c_dc_temp AS m_dc_temp,
           (CASE WHEN json_extract(inp, '$.etoday') IS NULL THEN NULL WHEN json_type(json_extract(inp, '$.etoday')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(inp, '$.etoday')) = 'VARCHAR' THEN TRY_CAST(json_extract(inp, '$.etoday') ->> '$' AS DOUBLE) WHEN json_type(json_extract(inp, '$.etoday')) = 'BOOLEAN' THEN CASE WHEN json_extract(inp, '$.etoday') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) AS m_daily_pv_energy,
           (CASE WHEN json_extract(inp, '$.etotal') IS NULL THEN NULL WHEN json_type(json_extract(inp, '$.etotal')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(inp, '$.etotal')) = 'VARCHAR' THEN TRY_CAST(json_extract(inp, '$.etotal') ->> '$' AS DOUBLE) WHEN json_type(json_extract(inp, '$.etotal')) = 'BOOLEAN' THEN CASE WHEN json_extract(inp, '$.etotal') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) AS m_total_pv_energy,
           (CASE WHEN json_extract(bat, '$.etodayChg') IS NULL THEN NULL WHEN json_type(json_extract(bat, '$.etodayChg')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(bat, '$.etodayChg')) = 'VARCHAR' THEN TRY_CAST(json_extract(bat, '$.etodayChg') ->> '$' AS DOUBLE) WHEN json_type(json_extract(bat, '$.etodayChg')) = 'BOOLEAN' THEN CASE WHEN json_extract(bat, '$.etodayChg') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) AS m_daily_battery_charge,
           (CASE WHEN json_extract(bat, '$.etodayDischg') IS NULL THEN NULL WHEN json_type(json_extract(bat, '$.etodayDischg')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(bat, '$.etodayDischg')) = 'VARCHAR' THEN TRY_CAST(json_extract(bat, '$.etodayDischg') ->> '$' AS DOUBLE) WHEN json_type(json_extract(bat, '$.etodayDischg')) = 'BOOLEAN' THEN CASE WHEN json_extract(bat, '$.etodayDischg') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) AS m_daily_battery_discharge,
           (CASE WHEN json_extract(grd, '$.etodayFrom') IS NULL THEN NULL WHEN json_type(json_extract(grd, '$.etodayFrom')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(grd, '$.etodayFrom')) = 'VARCHAR' THEN TRY_CAST(json_extract(grd, '$.etodayFrom') ->> '$' AS DOUBLE) WHEN json_type(json_extract(grd, '$.etodayFrom')) = 'BOOLEAN' THEN CASE WHEN json_extract(grd, '$.etodayFrom') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) AS m_daily_grid_import,
           (CASE WHEN json_extract(grd, '$.etodayTo') IS NULL THEN NULL WHEN json_type(json_extract(grd, '$.etodayTo')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(grd, '$.etodayTo')) = 'VARCHAR' THEN TRY_CAST(json_extract(grd, '$.etodayTo') ->> '$' AS DOUBLE) WHEN json_type(json_extract(grd, '$.etodayTo')) = 'BOOLEAN' THEN CASE WHEN json_extract(grd, '$.etodayTo') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) AS m_daily_grid_export,
           (CASE WHEN json_extract(ld, '$.dailyUsed') IS NULL THEN NULL WHEN json_type(json_extract(ld, '$.dailyUsed')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(json_extract(ld, '$.dailyUsed')) = 'VARCHAR' THEN TRY_CAST(json_extract(ld, '$.dailyUsed') ->> '$' AS DOUBLE) WHEN json_type(json_extract(ld, '$.dailyUsed')) = 'BOOLEAN' THEN CASE WHEN json_extract(ld, '$.dailyUsed') ->> '$' = 'true' THEN 1.0 ELSE 0.0 END END) AS m_daily_load_energy,
           CAST(NULL AS DOUBLE) AS m_ct_power,
           CAST(NULL AS DOUBLE) AS m_ct_load_power
    FROM kept
)
SELECT time, site_name, 'sunsynk' AS source_type, inverter_name, inverter_sn, TRY_CAST(m_pv1_voltage AS DECIMAL(7,2)) AS pv1_voltage, TRY_CAST(m_pv1_current AS DECIMAL(7,2)) AS pv1_current, TRY_CAST(m_pv1_power AS DECIMAL(9,2)) AS pv1_power, TRY_CAST(m_pv2_voltage AS DECIMAL(7,2)) AS pv2_voltage, TRY_CAST(m_pv2_current AS DECIMAL(7,2)) AS pv2_current, TRY_CAST(m_pv2_power AS DECIMAL(9,2)) AS pv2_power, TRY_CAST(m_battery_voltage AS DECIMAL(7,2)) AS battery_voltage, TRY_CAST(m_battery_current AS DECIMAL(7,2)) AS battery_current, TRY_CAST(m_battery_power AS DECIMAL(9,2)) AS battery_power, TRY_CAST(m_battery_soc AS DECIMAL(5,1)) AS battery_soc, TRY_CAST(m_battery_temp AS DECIMAL(5,1)) AS battery_temp, TRY_CAST(m_grid_voltage AS DECIMAL(7,2)) AS grid_voltage, TRY_CAST(m_grid_frequency AS DECIMAL(6,3)) AS grid_frequency, TRY_CAST(m_grid_power AS DECIMAL(9,2)) AS grid_power, TRY_CAST(m_grid_current AS DECIMAL(7,2)) AS grid_current, TRY_CAST(m_load_power AS DECIMAL(9,2)) AS load_power, TRY_CAST(m_load_voltage AS DECIMAL(7,2)) AS load_voltage, TRY_CAST(m_inverter_temp AS DECIMAL(5,1)) AS inverter_temp, TRY_CAST(m_dc_temp AS DECIMAL(5,1)) AS dc_temp, TRY_CAST(m_daily_pv_energy AS DECIMAL(9,2)) AS daily_pv_energy, TRY_CAST(m_total_pv_energy AS DECIMAL(12,2)) AS total_pv_energy, TRY_CAST(m_daily_battery_charge AS DECIMAL(9,2)) AS daily_battery_charge, TRY_CAST(m_daily_battery_discharge AS DECIMAL(9,2)) AS daily_battery_discharge, TRY_CAST(m_daily_grid_import AS DECIMAL(9,2)) AS daily_grid_import, TRY_CAST(m_daily_grid_export AS DECIMAL(9,2)) AS daily_grid_export, TRY_CAST(m_daily_load_energy AS DECIMAL(9,2)) AS daily_load_energy, TRY_CAST(elapsed_ms AS INTEGER) AS poll_duration_ms, p_flow IS NOT NULL AS poll_success, TRY_CAST(m_ct_power AS DECIMAL(9,2)) AS ct_power, TRY_CAST(m_ct_load_power AS DECIMAL(9,2)) AS ct_load_power
FROM merged
WHERE time IS NOT NULL AND site_name IS NOT NULL AND inverter_name IS NOT NULL AND inverter_sn IS NOT NULL
  AND NOT ((m_pv1_voltage IS NOT NULL AND TRY_CAST(m_pv1_voltage AS DECIMAL(7,2)) IS NULL) OR (m_pv1_current IS NOT NULL AND TRY_CAST(m_pv1_current AS DECIMAL(7,2)) IS NULL) OR (m_pv1_power IS NOT NULL AND TRY_CAST(m_pv1_power AS DECIMAL(9,2)) IS NULL) OR (m_pv2_voltage IS NOT NULL AND TRY_CAST(m_pv2_voltage AS DECIMAL(7,2)) IS NULL) OR (m_pv2_current IS NOT NULL AND TRY_CAST(m_pv2_current AS DECIMAL(7,2)) IS NULL) OR (m_pv2_power IS NOT NULL AND TRY_CAST(m_pv2_power AS DECIMAL(9,2)) IS NULL) OR (m_battery_voltage IS NOT NULL AND TRY_CAST(m_battery_voltage AS DECIMAL(7,2)) IS NULL) OR (m_battery_current IS NOT NULL AND TRY_CAST(m_battery_current AS DECIMAL(7,2)) IS NULL) OR (m_battery_power IS NOT NULL AND TRY_CAST(m_battery_power AS DECIMAL(9,2)) IS NULL) OR (m_battery_soc IS NOT NULL AND TRY_CAST(m_battery_soc AS DECIMAL(5,1)) IS NULL) OR (m_battery_temp IS NOT NULL AND TRY_CAST(m_battery_temp AS DECIMAL(5,1)) IS NULL) OR (m_grid_voltage IS NOT NULL AND TRY_CAST(m_grid_voltage AS DECIMAL(7,2)) IS NULL) OR (m_grid_frequency IS NOT NULL AND TRY_CAST(m_grid_frequency AS DECIMAL(6,3)) IS NULL) OR (m_grid_power IS NOT NULL AND TRY_CAST(m_grid_power AS DECIMAL(9,2)) IS NULL) OR (m_grid_current IS NOT NULL AND TRY_CAST(m_grid_current AS DECIMAL(7,2)) IS NULL) OR (m_load_power IS NOT NULL AND TRY_CAST(m_load_power AS DECIMAL(9,2)) IS NULL) OR (m_load_voltage IS NOT NULL AND TRY_CAST(m_load_voltage AS DECIMAL(7,2)) IS NULL) OR (m_inverter_temp IS NOT NULL AND TRY_CAST(m_inverter_temp AS DECIMAL(5,1)) IS NULL) OR (m_dc_temp IS NOT NULL AND TRY_CAST(m_dc_temp AS DECIMAL(5,1)) IS NULL) OR (m_daily_pv_energy IS NOT NULL AND TRY_CAST(m_daily_pv_energy AS DECIMAL(9,2)) IS NULL) OR (m_total_pv_energy IS NOT NULL AND TRY_CAST(m_total_pv_energy AS DECIMAL(12,2)) IS NULL) OR (m_daily_battery_charge IS NOT NULL AND TRY_CAST(m_daily_battery_charge AS DECIMAL(9,2)) IS NULL) OR (m_daily_battery_discharge IS NOT NULL AND TRY_CAST(m_daily_battery_discharge AS DECIMAL(9,2)) IS NULL) OR (m_daily_grid_import IS NOT NULL AND TRY_CAST(m_daily_grid_import AS DECIMAL(9,2)) IS NULL) OR (m_daily_grid_export IS NOT NULL AND TRY_CAST(m_daily_grid_export AS DECIMAL(9,2)) IS NULL) OR (m_daily_load_energy IS NOT NULL AND TRY_CAST(m_daily_load_energy AS DECIMAL(9,2)) IS NULL) OR (m_ct_power IS NOT NULL AND TRY_CAST(m_ct_power AS DECIMAL(9,2)) IS NULL) OR (m_ct_load_power IS NOT NULL AND TRY_CAST(m_ct_load_power AS DECIMAL(9,2)) IS NULL))
