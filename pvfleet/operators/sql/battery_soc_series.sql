-- Battery charge averaged over all readings of each minute today.
SELECT site_name, date_trunc('minute', time) AS minute, CAST(avg(battery_soc) AS DOUBLE) AS soc FROM solar_readings WHERE time >= TIMESTAMPTZ '2024-02-09 22:00:00+00' AND time <= TIMESTAMPTZ '2024-02-10 10:30:00+00' AND battery_soc IS NOT NULL GROUP BY site_name, minute
