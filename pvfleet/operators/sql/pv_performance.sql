WITH power AS (
  SELECT site_name, inverter_name, date_trunc('hour', time) AS hour, avg((pv1_power + coalesce(pv2_power, 0))::DOUBLE) AS pv
  FROM solar_readings
  GROUP BY ALL
), sun AS (
  SELECT site_name, date_trunc('hour', time) AS hour, avg(solar_rad::DOUBLE) AS rad
  FROM weather_readings
  GROUP BY ALL
), hours AS (
  SELECT site_name, inverter_name, hour, pv, rad,
    sum(pv * rad) OVER (PARTITION BY site_name, inverter_name) / sum(rad * rad) OVER (PARTITION BY site_name, inverter_name) AS k
  FROM power JOIN sun USING (site_name, hour)
  WHERE pv IS NOT NULL AND rad > 0
), days AS (
  SELECT site_name, inverter_name, CAST(hour + INTERVAL 2 HOUR AS DATE) AS local_date, count(*) AS hours,
    sum(pv / 1000) AS actual_kwh, sum(k * rad / 1000) AS expected_kwh
  FROM hours
  GROUP BY ALL
)
SELECT *, CASE WHEN expected_kwh <> 0 THEN actual_kwh / expected_kwh END AS performance
FROM days
