-- This local month's grid import per enabled site.
SELECT s.site_name, CAST(coalesce(round_even(m.grid, 1), 0) AS DOUBLE) AS month_grid_kwh
FROM (SELECT site_name FROM sites WHERE enabled) s
LEFT JOIN (SELECT site_name, sum(day_max) AS grid FROM (
    SELECT site_name, CAST(time AT TIME ZONE 'Africa/Johannesburg' AS DATE) AS d, max(daily_grid_import) AS day_max FROM solar_readings
    WHERE time >= TIMESTAMPTZ '2024-01-31 22:00:00+00' AND time <= TIMESTAMPTZ '2024-02-10 10:30:00+00' AND daily_grid_import BETWEEN 0.01 AND 9000
    GROUP BY site_name, d) GROUP BY site_name) m USING (site_name)
