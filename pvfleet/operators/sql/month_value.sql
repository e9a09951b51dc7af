-- Block-tariff value of this month's PV and cost of its grid import.
SELECT site_name, pv_value_r, grid_cost_r FROM (
WITH pv AS (SELECT s.site_name, CAST(coalesce(round_even(m.pv, 1), 0) AS DOUBLE) AS month_pv_kwh
FROM (SELECT site_name FROM sites WHERE enabled) s
LEFT JOIN (SELECT site_name, sum(daily_pv_energy) AS pv FROM (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY site_name, inverter_name, local_date ORDER BY time DESC, grid_power DESC NULLS LAST, load_power DESC NULLS LAST, battery_power DESC NULLS LAST, site_name DESC NULLS LAST, inverter_name DESC NULLS LAST, daily_pv_energy DESC NULLS LAST, local_date DESC NULLS LAST) AS rn
        FROM (SELECT *, CAST(time AT TIME ZONE 'Africa/Johannesburg' AS DATE) AS local_date FROM solar_readings WHERE time >= TIMESTAMPTZ '2024-01-31 22:00:00+00' AND time <= TIMESTAMPTZ '2024-02-10 10:30:00+00' AND daily_pv_energy > 0)
    ) WHERE rn = 1) GROUP BY site_name) m USING (site_name)), grid AS (SELECT s.site_name, CAST(coalesce(round_even(m.grid, 1), 0) AS DOUBLE) AS month_grid_kwh
FROM (SELECT site_name FROM sites WHERE enabled) s
LEFT JOIN (SELECT site_name, sum(day_max) AS grid FROM (
    SELECT site_name, CAST(time AT TIME ZONE 'Africa/Johannesburg' AS DATE) AS d, max(daily_grid_import) AS day_max FROM solar_readings
    WHERE time >= TIMESTAMPTZ '2024-01-31 22:00:00+00' AND time <= TIMESTAMPTZ '2024-02-10 10:30:00+00' AND daily_grid_import BETWEEN 0.01 AND 9000
    GROUP BY site_name, d) GROUP BY site_name) m USING (site_name)),
m AS (SELECT pv.site_name, month_pv_kwh, month_grid_kwh FROM pv JOIN grid USING (site_name))
SELECT site_name, month_pv_kwh, month_grid_kwh,
       CAST(greatest(0, (SELECT CASE WHEN CAST(month_pv_kwh AS DECIMAL(12,1)) IS NULL THEN NULL WHEN CAST(month_pv_kwh AS DECIMAL(12,1)) <= 0 THEN 0 ELSE
        sum(b.rate * greatest(0, least(CAST(month_pv_kwh AS DECIMAL(12,1)), coalesce(b.hi, CAST(month_pv_kwh AS DECIMAL(12,1)))) - b.lo) * b.vat) END
     FROM (SELECT DISTINCT * FROM tariff_blocks) b WHERE b.tariff = 'block')) AS DOUBLE) AS pv_value_r,
       CAST(greatest(0, (SELECT CASE WHEN CAST(month_grid_kwh AS DECIMAL(12,1)) IS NULL THEN NULL WHEN CAST(month_grid_kwh AS DECIMAL(12,1)) <= 0 THEN 0 ELSE
        sum(b.rate * greatest(0, least(CAST(month_grid_kwh AS DECIMAL(12,1)), coalesce(b.hi, CAST(month_grid_kwh AS DECIMAL(12,1)))) - b.lo) * b.vat) END
     FROM (SELECT DISTINCT * FROM tariff_blocks) b WHERE b.tariff = 'block')) AS DOUBLE) AS grid_cost_r
FROM m
)
