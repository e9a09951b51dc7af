WITH measured AS (
  SELECT site_name, inverter_name, time, 'pv' AS measure, pv1_power + coalesce(pv2_power, 0) AS power, daily_pv_energy AS counter
  FROM solar_readings
  UNION ALL
  SELECT site_name, inverter_name, time, 'charge', CASE WHEN battery_power IS NOT NULL THEN greatest(-battery_power, 0) END, daily_battery_charge
  FROM solar_readings
  UNION ALL
  SELECT site_name, inverter_name, time, 'discharge', CASE WHEN battery_power IS NOT NULL THEN greatest(battery_power, 0) END, daily_battery_discharge
  FROM solar_readings
), readings AS (
  SELECT site_name, inverter_name, CAST(time + INTERVAL 2 HOUR AS DATE) AS local_date, measure, time, max(power) AS power, max(counter) AS counter
  FROM measured
  WHERE power IS NOT NULL AND counter IS NOT NULL
  GROUP BY ALL
), steps AS (
  SELECT site_name, inverter_name, local_date, measure,
    epoch_us(time) - lag(epoch_us(time)) OVER w AS micros,
    power + lag(power) OVER w AS powers,
    counter - lag(counter) OVER w AS gain
  FROM readings
  WINDOW w AS (PARTITION BY site_name, inverter_name, local_date, measure ORDER BY time)
)
SELECT site_name, inverter_name, local_date, measure, count(*) AS steps,
  sum(powers::DOUBLE / 2 * micros / 3.6e12) AS power_kwh, sum(gain)::DOUBLE AS counter_kwh
FROM steps
WHERE micros <= 600000000 AND gain >= 0
GROUP BY ALL
