-- Per site: readings, first and last time.
SELECT site_name, count(*) AS readings, min(time) AS first_time, max(time) AS last_time FROM solar_readings GROUP BY site_name
