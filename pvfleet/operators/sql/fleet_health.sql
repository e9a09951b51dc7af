-- Per registered site: reporting state, inverters seen today, configured inverters and partial-poll share.
WITH r AS (
    SELECT site_name, inverter_name, time, poll_success FROM solar_readings
    WHERE time <= TIMESTAMPTZ '2024-02-10 10:30:00+00'
), last AS (
    SELECT site_name, max(time) AS last_poll FROM r GROUP BY site_name
), today AS (
    SELECT site_name, count(*) AS rows_today, count(DISTINCT inverter_name) AS inverters_today,
           count(*) FILTER (WHERE NOT poll_success) AS partial
    FROM r WHERE time >= TIMESTAMPTZ '2024-02-09 22:00:00+00' GROUP BY site_name
)
SELECT s.site_name, s.enabled, l.last_poll,
       CAST((epoch_us(TIMESTAMPTZ '2024-02-10 10:30:00+00') - epoch_us(l.last_poll)) // 1000000 AS BIGINT) AS age_s,
       CASE WHEN (epoch_us(TIMESTAMPTZ '2024-02-10 10:30:00+00') - epoch_us(l.last_poll)) // 1000000 <= 300 THEN 'fresh'
            WHEN (epoch_us(TIMESTAMPTZ '2024-02-10 10:30:00+00') - epoch_us(l.last_poll)) // 1000000 < 600 THEN 'stale'
            ELSE 'silent' END AS state,
       CAST(coalesce(t.rows_today, 0) AS BIGINT) AS rows_today,
       CAST(coalesce(t.inverters_today, 0) AS BIGINT) AS inverters_today,
       CASE WHEN coalesce(t.rows_today, 0) > 0 THEN t.partial / t.rows_today END AS partial_share,
       CAST(coalesce(len(s.inverters), 0) AS INTEGER) AS configured
FROM sites s LEFT JOIN last l USING (site_name) LEFT JOIN today t USING (site_name)
