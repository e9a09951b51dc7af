-- Grid and battery state and the four flows per enabled site.
SELECT site_name,
    CASE WHEN grid_w > 15 THEN 'Importing' WHEN grid_w < -15 THEN 'Exporting' ELSE 'Idle' END AS grid_state,
    CASE WHEN batt_w > 15 THEN 'Discharging' WHEN batt_w < -15 THEN 'Charging' ELSE 'Idle' END AS battery_state,
    CASE WHEN abs(solar_w) < 15 THEN 'idle' WHEN abs(solar_w) < 600 THEN 'slow' WHEN abs(solar_w) < 2500 THEN 'med' ELSE 'fast' END AS solar_intensity, CASE WHEN abs(load_w) < 15 THEN 'idle' WHEN abs(load_w) < 600 THEN 'slow' WHEN abs(load_w) < 2500 THEN 'med' ELSE 'fast' END AS load_intensity,
    CASE WHEN abs(grid_w) < 15 THEN 'idle' WHEN abs(grid_w) < 600 THEN 'slow' WHEN abs(grid_w) < 2500 THEN 'med' ELSE 'fast' END AS grid_intensity, CASE WHEN abs((-batt_w)) < 15 THEN 'idle' WHEN abs((-batt_w)) < 600 THEN 'slow' WHEN abs((-batt_w)) < 2500 THEN 'med' ELSE 'fast' END AS battery_intensity,
    CASE WHEN abs(solar_w) < 15 THEN 'idle' WHEN solar_w > 0 THEN 'fwd' ELSE 'rev' END AS solar_direction, CASE WHEN abs(load_w) < 15 THEN 'idle' WHEN load_w > 0 THEN 'fwd' ELSE 'rev' END AS load_direction,
    CASE WHEN abs(grid_w) < 15 THEN 'idle' WHEN grid_w > 0 THEN 'fwd' ELSE 'rev' END AS grid_direction, CASE WHEN abs((-batt_w)) < 15 THEN 'idle' WHEN (-batt_w) > 0 THEN 'fwd' ELSE 'rev' END AS battery_direction,
    solar_w > 50 AS solar_active, load_w > 50 AS load_active
FROM (SELECT s.site_name,
    CAST(coalesce(round(f.pv), 0) AS INTEGER) AS solar_w,
    CAST(coalesce(round(f.batt), 0) AS INTEGER) AS batt_w,
    CAST(coalesce(round(f.grid), 0) AS INTEGER) AS grid_w,
    CAST(coalesce(round(f.load), 0) AS INTEGER) AS load_w,
    CAST(coalesce(f.soc, 0) AS DECIMAL(5,1)) AS soc,
    CAST(coalesce(f.batt_temp, 0) AS DECIMAL(5,1)) AS batt_temp,
    CAST(coalesce(f.batt_v, 0) AS DECIMAL(5,2)) AS batt_v,
    CAST(coalesce(f.grid_v, 0) AS DECIMAL(5,1)) AS grid_v,
    CAST(coalesce(f.grid_hz, 0) AS DECIMAL(5,2)) AS grid_hz,
    f.last_poll
FROM (SELECT site_name FROM sites WHERE enabled) s LEFT JOIN (
    SELECT site_name,
        sum(pv1_power + coalesce(pv2_power, 0)) AS pv, sum(battery_power) AS batt,
        sum(grid_power) AS grid, sum(load_power) AS load,
        CASE WHEN count(battery_soc) = 0 THEN NULL ELSE CAST(sign(sum(CAST(round(battery_soc * 10) AS HUGEINT))) * ((2 * abs(sum(CAST(round(battery_soc * 10) AS HUGEINT))) + 1 * count(battery_soc)) // (2 * 1 * count(battery_soc))) AS DECIMAL(18,0)) / 10 END AS soc,
        CASE WHEN count(battery_temp) = 0 THEN NULL ELSE CAST(sign(sum(CAST(round(battery_temp * 10) AS HUGEINT))) * ((2 * abs(sum(CAST(round(battery_temp * 10) AS HUGEINT))) + 1 * count(battery_temp)) // (2 * 1 * count(battery_temp))) AS DECIMAL(18,0)) / 10 END AS batt_temp,
        CASE WHEN count(battery_voltage) = 0 THEN NULL ELSE CAST(sign(sum(CAST(round(battery_voltage * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(battery_voltage * 100) AS HUGEINT))) + 1 * count(battery_voltage)) // (2 * 1 * count(battery_voltage))) AS DECIMAL(18,0)) / 100 END AS batt_v,
        CASE WHEN count(grid_voltage) = 0 THEN NULL ELSE CAST(sign(sum(CAST(round(grid_voltage * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(grid_voltage * 100) AS HUGEINT))) + 10 * count(grid_voltage)) // (2 * 10 * count(grid_voltage))) AS DECIMAL(18,0)) / 10 END AS grid_v,
        CASE WHEN count(grid_frequency) = 0 THEN NULL ELSE CAST(sign(sum(CAST(round(grid_frequency * 1000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(grid_frequency * 1000) AS HUGEINT))) + 10 * count(grid_frequency)) // (2 * 10 * count(grid_frequency))) AS DECIMAL(18,0)) / 100 END AS grid_hz,
        max(time) AS last_poll
    FROM (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY site_name, inverter_name ORDER BY time DESC, grid_power DESC NULLS LAST, load_power DESC NULLS LAST, battery_power DESC NULLS LAST, site_name DESC NULLS LAST, inverter_name DESC NULLS LAST, pv1_power DESC NULLS LAST, pv2_power DESC NULLS LAST, battery_soc DESC NULLS LAST, battery_temp DESC NULLS LAST, battery_voltage DESC NULLS LAST, grid_voltage DESC NULLS LAST, grid_frequency DESC NULLS LAST) AS rn
        FROM (SELECT time, site_name, inverter_name, grid_power, load_power, battery_power, pv1_power, pv2_power, battery_soc, battery_temp, battery_voltage, grid_voltage, grid_frequency FROM solar_readings WHERE time > TIMESTAMPTZ '2024-02-10 10:20:00+00' AND time <= TIMESTAMPTZ '2024-02-10 10:30:00+00')
    ) WHERE rn = 1) GROUP BY site_name
) f USING (site_name))
