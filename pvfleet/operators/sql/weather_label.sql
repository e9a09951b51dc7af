-- Each weather row's WMO code with its display emoji and description.
SELECT w.time, w.site_name, w.weather_code,
       CASE WHEN w.weather_code IS NULL THEN '🌡️' ELSE coalesce(c.emoji, '🌡️') END AS emoji,
       CASE WHEN w.weather_code IS NULL THEN 'Code None' ELSE coalesce(c.display_label, 'Code ' || CAST(w.weather_code AS VARCHAR)) END AS description
FROM weather_readings w LEFT JOIN weather_codes c ON w.weather_code = c.code
