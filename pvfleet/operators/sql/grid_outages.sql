WITH readings AS (
  SELECT site_name, inverter_name, time, max(grid_voltage) AS voltage
  FROM solar_readings
  GROUP BY site_name, inverter_name, time
  HAVING max(grid_voltage) IS NOT NULL
), marked AS (
  SELECT *,
    lead(time) OVER (PARTITION BY site_name, inverter_name ORDER BY time) AS next_time,
    row_number() OVER (PARTITION BY site_name, inverter_name ORDER BY time)
      - row_number() OVER (PARTITION BY site_name, inverter_name, voltage = 0 ORDER BY time) AS run
  FROM readings
), outages AS (
  SELECT site_name, inverter_name, min(time) AS started, max(time) AS last_out,
    CASE WHEN max(next_time) > max(time) THEN max(next_time) END AS ended, count(*) AS readings
  FROM marked
  WHERE voltage = 0
  GROUP BY site_name, inverter_name, run
)
SELECT o.site_name, o.inverter_name, o.started, o.last_out, o.ended, o.readings, min(r.battery_soc) AS min_soc
FROM outages o
JOIN solar_readings r
  ON r.site_name = o.site_name AND r.inverter_name = o.inverter_name AND r.time BETWEEN o.started AND o.last_out
GROUP BY ALL
