-- The streamed cadence equals the batch cadence over the whole table.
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
