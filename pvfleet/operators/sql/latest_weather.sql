-- The newest weather row per site, labelled for display.
SELECT l.site_name, l.temp_c, l.feels_like_c, l.cloud_cover, l.precipitation, l.wind_speed, l.wind_direction, l.humidity, l.weather_code, l.uv_index, l.sunrise, l.sunset, l.solar_rad, l.is_day, l.time AS last_updated, CASE WHEN l.weather_code IS NULL THEN '🌡️' ELSE coalesce(c.emoji, '🌡️') END AS emoji, CASE WHEN l.weather_code IS NULL THEN 'Code None' ELSE coalesce(c.display_label, 'Code ' || CAST(l.weather_code AS VARCHAR)) END AS description FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_name ORDER BY time DESC, temp_c DESC NULLS LAST, feels_like_c DESC NULLS LAST, cloud_cover DESC NULLS LAST, precipitation DESC NULLS LAST, wind_speed DESC NULLS LAST, wind_direction DESC NULLS LAST, humidity DESC NULLS LAST, weather_code DESC NULLS LAST, uv_index DESC NULLS LAST, sunrise DESC NULLS LAST, sunset DESC NULLS LAST, solar_rad DESC NULLS LAST, is_day DESC NULLS LAST) AS rn FROM weather_readings WHERE time <= TIMESTAMPTZ '2024-02-10 10:30:00+00') WHERE rn = 1) l LEFT JOIN weather_codes c ON l.weather_code = c.code
