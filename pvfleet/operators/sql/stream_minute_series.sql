-- Closed minutes (ended by the watermark: greatest time minus 10 minutes) of the per-site power sums.
WITH per_inv AS (
    SELECT site_name, inverter_name, date_trunc('minute', time) AS minute,
           avg(pv1_power + coalesce(pv2_power, 0)) AS pv, avg(load_power) AS load, avg(battery_power) AS batt, avg(grid_power) AS grid
    FROM solar_readings GROUP BY ALL
)
SELECT site_name, minute, CAST(sum(pv) AS DOUBLE) AS pv_w, CAST(sum(load) AS DOUBLE) AS load_w, CAST(sum(batt) AS DOUBLE) AS batt_w, CAST(sum(grid) AS DOUBLE) AS grid_w
FROM per_inv
WHERE minute + INTERVAL 1 MINUTE <= (SELECT max(time) FROM solar_readings) - INTERVAL 10 MINUTE
GROUP BY site_name, minute
