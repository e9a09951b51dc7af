-- Per poll: the last positive record of the DC and inverter (else AC) temperature histories.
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
