-- Band names for battery charge, self-sufficiency, cloud cover and battery temperature validity.
WITH f AS (SELECT s.site_name,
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
) f USING (site_name)
), s AS (SELECT site_name,
    CAST(least(100, greatest(0, round_even(100 * (1 - grid / greatest(load, 0.001)), 0))) AS INTEGER) AS self_suff,
    CAST(round_even(load, 1) AS DOUBLE) AS daily_load_kwh,
    CAST(round_even(grid, 1) AS DOUBLE) AS daily_grid_kwh,
    CAST(round_even(pv, 1) AS DOUBLE) AS daily_pv_kwh,
    CAST(round_even(greatest(0, (load - grid) * 4.50), 2) AS DOUBLE) AS solar_savings_r
FROM (SELECT site_name, coalesce(load_kwh, 1) AS load, coalesce(grid_kwh, 0) AS grid, coalesce(pv_kwh, 0) AS pv FROM (SELECT s.site_name, c.load_kwh, c.grid_kwh, c.pv_kwh, coalesce(c.has_data, false) AS has_data
FROM (SELECT site_name FROM sites WHERE enabled) s LEFT JOIN (
    SELECT site_name,
        coalesce(max(daily_load_energy) FILTER (WHERE daily_grid_import > 0), max(daily_load_energy)) AS load_kwh,
        max(daily_grid_import) AS grid_kwh, sum(daily_pv_energy) AS pv_kwh, true AS has_data
    FROM (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY site_name, inverter_name ORDER BY time DESC, grid_power DESC NULLS LAST, load_power DESC NULLS LAST, battery_power DESC NULLS LAST, site_name DESC NULLS LAST, inverter_name DESC NULLS LAST, daily_load_energy DESC NULLS LAST, daily_grid_import DESC NULLS LAST, daily_pv_energy DESC NULLS LAST) AS rn
        FROM (SELECT time, site_name, inverter_name, grid_power, load_power, battery_power, daily_load_energy, daily_grid_import, daily_pv_energy FROM solar_readings WHERE time >= TIMESTAMPTZ '2024-02-09 23:00:00+00' AND time <= TIMESTAMPTZ '2024-02-10 10:30:00+00' AND daily_load_energy > 0 AND daily_load_energy < 200)
    ) WHERE rn = 1) GROUP BY site_name
) c USING (site_name)))
), w AS (SELECT l.site_name, l.temp_c, l.feels_like_c, l.cloud_cover, l.precipitation, l.wind_speed, l.wind_direction, l.humidity, l.weather_code, l.uv_index, l.sunrise, l.sunset, l.solar_rad, l.is_day, l.time AS last_updated, CASE WHEN l.weather_code IS NULL THEN '🌡️' ELSE coalesce(c.emoji, '🌡️') END AS emoji, CASE WHEN l.weather_code IS NULL THEN 'Code None' ELSE coalesce(c.display_label, 'Code ' || CAST(l.weather_code AS VARCHAR)) END AS description FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_name ORDER BY time DESC, temp_c DESC NULLS LAST, feels_like_c DESC NULLS LAST, cloud_cover DESC NULLS LAST, precipitation DESC NULLS LAST, wind_speed DESC NULLS LAST, wind_direction DESC NULLS LAST, humidity DESC NULLS LAST, weather_code DESC NULLS LAST, uv_index DESC NULLS LAST, sunrise DESC NULLS LAST, sunset DESC NULLS LAST, solar_rad DESC NULLS LAST, is_day DESC NULLS LAST) AS rn FROM weather_readings WHERE time <= TIMESTAMPTZ '2024-02-10 10:30:00+00') WHERE rn = 1) l LEFT JOIN weather_codes c ON l.weather_code = c.code
)
SELECT f.site_name,
       CASE WHEN f.soc > 60 THEN 'good' WHEN f.soc > 25 THEN 'moderate' ELSE 'low' END AS soc_band,
       CASE WHEN s.self_suff > 80 THEN 'good' WHEN s.self_suff > 50 THEN 'moderate' ELSE 'low' END AS self_suff_band,
       CASE WHEN coalesce(w.cloud_cover, 0) < 30 THEN 'clear' WHEN coalesce(w.cloud_cover, 0) < 70 THEN 'partial' ELSE 'overcast' END AS cloud_band,
       f.batt_temp > 5 AS batt_temp_valid
FROM f JOIN s USING (site_name) LEFT JOIN w USING (site_name)
