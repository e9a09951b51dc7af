-- Today's load, grid import and PV energy per enabled site.
SELECT s.site_name, c.load_kwh, c.grid_kwh, c.pv_kwh, coalesce(c.has_data, false) AS has_data
FROM (SELECT site_name FROM sites WHERE enabled) s LEFT JOIN (
    SELECT site_name,
        coalesce(max(daily_load_energy) FILTER (WHERE daily_grid_import > 0), max(daily_load_energy)) AS load_kwh,
        max(daily_grid_import) AS grid_kwh, sum(daily_pv_energy) AS pv_kwh, true AS has_data
    FROM (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY site_name, inverter_name ORDER BY time DESC, grid_power DESC NULLS LAST, load_power DESC NULLS LAST, battery_power DESC NULLS LAST, site_name DESC NULLS LAST, inverter_name DESC NULLS LAST, daily_load_energy DESC NULLS LAST, daily_grid_import DESC NULLS LAST, daily_pv_energy DESC NULLS LAST) AS rn
        FROM (SELECT time, site_name, inverter_name, grid_power, load_power, battery_power, daily_load_energy, daily_grid_import, daily_pv_energy FROM solar_readings WHERE time >= TIMESTAMPTZ '2024-02-09 23:00:00+00' AND time <= TIMESTAMPTZ '2024-02-10 10:30:00+00' AND daily_load_energy > 0 AND daily_load_energy < 200)
    ) WHERE rn = 1) GROUP BY site_name
) c USING (site_name)
