-- Highest one-minute PV, load and grid-import totals since 01:00 local per enabled site.
SELECT s.site_name, CAST(coalesce(p.pv, 0) AS DOUBLE) AS peak_pv, CAST(coalesce(p.load, 0) AS DOUBLE) AS peak_load, CAST(coalesce(p.grid, 0) AS DOUBLE) AS peak_grid
FROM (SELECT site_name FROM sites WHERE enabled) s LEFT JOIN (
    SELECT site_name, max(pv) AS pv, max(load) AS load, max(grid) AS grid FROM (
        SELECT site_name, minute, sum(pv_w) AS pv, sum(load_w) AS load, sum(grid_pos_w) AS grid FROM (SELECT site_name, inverter_name, date_trunc('minute', time) AS minute,
    count(*) AS rows,
    avg(pv1_power + coalesce(pv2_power, 0)) AS pv_w, avg(load_power) AS load_w,
    avg(battery_power) AS batt_w, avg(grid_power) AS grid_w,
    avg(CASE WHEN grid_power > 0 THEN grid_power ELSE 0 END) AS grid_pos_w,
    CAST(sum(battery_soc) AS DOUBLE) AS soc_sum, count(battery_soc) AS soc_n,
    CAST(sum(grid_voltage) AS DOUBLE) AS grid_v_sum, count(grid_voltage) AS grid_v_n,
    avg(CASE WHEN inverter_temp < 100 THEN inverter_temp END) AS inv_temp,
    avg(CASE WHEN dc_temp < 100 THEN dc_temp END) AS dc_temp,
    avg(CASE WHEN battery_temp > 0 THEN battery_temp END) AS batt_temp
FROM solar_readings WHERE time >= TIMESTAMPTZ '2024-02-09 23:00:00+00' AND time <= TIMESTAMPTZ '2024-02-10 10:30:00+00'
GROUP BY site_name, inverter_name, minute) GROUP BY site_name, minute
    ) GROUP BY site_name
) p USING (site_name)
