-- This local month's PV per enabled site.
SELECT s.site_name, CAST(coalesce(round_even(m.pv, 1), 0) AS DOUBLE) AS month_pv_kwh
FROM (SELECT site_name FROM sites WHERE enabled) s
LEFT JOIN (SELECT site_name, sum(daily_pv_energy) AS pv FROM (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY site_name, inverter_name, local_date ORDER BY time DESC, grid_power DESC NULLS LAST, load_power DESC NULLS LAST, battery_power DESC NULLS LAST, site_name DESC NULLS LAST, inverter_name DESC NULLS LAST, daily_pv_energy DESC NULLS LAST, local_date DESC NULLS LAST) AS rn
        FROM (SELECT *, CAST(time AT TIME ZONE 'Africa/Johannesburg' AS DATE) AS local_date FROM solar_readings WHERE time >= TIMESTAMPTZ '2024-01-31 22:00:00+00' AND time <= TIMESTAMPTZ '2024-02-10 10:30:00+00' AND daily_pv_energy > 0)
    ) WHERE rn = 1) GROUP BY site_name) m USING (site_name)
