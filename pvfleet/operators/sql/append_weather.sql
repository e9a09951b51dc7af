-- Stored weather rows, and parsed responses at least 900 s after the site's newest row, stored or added.
WITH RECURSIVE p AS (WITH o AS (
    SELECT time, site_name, CASE WHEN json_valid(body) THEN body END AS body FROM weather_responses WHERE site_name IN (SELECT site_name FROM sites WHERE enabled AND latitude IS NOT NULL AND longitude IS NOT NULL) AND json_valid(body) AND try(json_type(CAST(body AS JSON))) = 'OBJECT'
), x AS (
    SELECT time, site_name, body,
           json_extract(body, '$.current') AS cur, json_extract(body, '$.daily') AS daily, json_extract(body, '$.error') AS err,
           json_extract(body, '$.current.temperature_2m') AS x_temp_c,
           json_extract(body, '$.current.apparent_temperature') AS x_feels_like_c,
           json_extract(body, '$.current.precipitation') AS x_precipitation,
           json_extract(body, '$.current.wind_speed_10m') AS x_wind_speed,
           json_extract(body, '$.current.uv_index') AS x_uv_index,
           json_extract(body, '$.current.shortwave_radiation') AS x_solar_rad,
           json_extract(body, '$.current.cloud_cover') AS x_cloud_cover,
           json_extract(body, '$.current.wind_direction_10m') AS x_wind_direction,
           json_extract(body, '$.current.relative_humidity_2m') AS x_humidity,
           json_extract(body, '$.current.weather_code') AS x_weather_code,
           json_extract(body, '$.current.is_day') AS x_is_day
    FROM o
), t AS (
    SELECT *,
           CASE WHEN json_type(x_temp_c) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(x_temp_c) = 'VARCHAR' THEN TRY_CAST(x_temp_c ->> '$' AS DECIMAL(5,1)) END AS temp_c,
           CASE WHEN json_type(x_feels_like_c) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(x_feels_like_c) = 'VARCHAR' THEN TRY_CAST(x_feels_like_c ->> '$' AS DECIMAL(5,1)) END AS feels_like_c,
           CASE WHEN json_type(x_precipitation) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(x_precipitation) = 'VARCHAR' THEN TRY_CAST(x_precipitation ->> '$' AS DECIMAL(6,2)) END AS precipitation,
           CASE WHEN json_type(x_wind_speed) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(x_wind_speed) = 'VARCHAR' THEN TRY_CAST(x_wind_speed ->> '$' AS DECIMAL(6,1)) END AS wind_speed,
           CASE WHEN json_type(x_uv_index) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(x_uv_index) = 'VARCHAR' THEN TRY_CAST(x_uv_index ->> '$' AS DECIMAL(4,1)) END AS uv_index,
           CASE WHEN json_type(x_solar_rad) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(x_solar_rad) = 'VARCHAR' THEN TRY_CAST(x_solar_rad ->> '$' AS DECIMAL(8,2)) END AS solar_rad,
           CASE WHEN json_type(x_cloud_cover) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(trunc(TRY_CAST(x_cloud_cover ->> '$' AS DOUBLE)) AS INTEGER) WHEN json_type(x_cloud_cover) = 'VARCHAR' AND regexp_full_match(x_cloud_cover ->> '$', '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(x_cloud_cover ->> '$') AS INTEGER) WHEN json_type(x_cloud_cover) = 'BOOLEAN' THEN CASE WHEN x_cloud_cover ->> '$' = 'true' THEN 1 ELSE 0 END END AS cloud_cover,
           CASE WHEN json_type(x_wind_direction) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(trunc(TRY_CAST(x_wind_direction ->> '$' AS DOUBLE)) AS INTEGER) WHEN json_type(x_wind_direction) = 'VARCHAR' AND regexp_full_match(x_wind_direction ->> '$', '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(x_wind_direction ->> '$') AS INTEGER) WHEN json_type(x_wind_direction) = 'BOOLEAN' THEN CASE WHEN x_wind_direction ->> '$' = 'true' THEN 1 ELSE 0 END END AS wind_direction,
           CASE WHEN json_type(x_humidity) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(trunc(TRY_CAST(x_humidity ->> '$' AS DOUBLE)) AS INTEGER) WHEN json_type(x_humidity) = 'VARCHAR' AND regexp_full_match(x_humidity ->> '$', '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(x_humidity ->> '$') AS INTEGER) WHEN json_type(x_humidity) = 'BOOLEAN' THEN CASE WHEN x_humidity ->> '$' = 'true' THEN 1 ELSE 0 END END AS humidity,
           CASE WHEN json_type(x_weather_code) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(trunc(TRY_CAST(x_weather_code ->> '$' AS DOUBLE)) AS INTEGER) WHEN json_type(x_weather_code) = 'VARCHAR' AND regexp_full_match(x_weather_code ->> '$', '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(x_weather_code ->> '$') AS INTEGER) WHEN json_type(x_weather_code) = 'BOOLEAN' THEN CASE WHEN x_weather_code ->> '$' = 'true' THEN 1 ELSE 0 END END AS weather_code,
           CASE WHEN json_type(x_is_day) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(trunc(TRY_CAST(x_is_day ->> '$' AS DOUBLE)) AS INTEGER) WHEN json_type(x_is_day) = 'VARCHAR' AND regexp_full_match(x_is_day ->> '$', '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(x_is_day ->> '$') AS INTEGER) WHEN json_type(x_is_day) = 'BOOLEAN' THEN CASE WHEN x_is_day ->> '$' = 'true' THEN 1 ELSE 0 END END AS is_day_int,
           CASE WHEN (CASE WHEN json_type(json_extract(body, '$.daily.sunrise[0]')) = 'VARCHAR' THEN json_extract_string(body, '$.daily.sunrise[0]') END) IS NULL OR (CASE WHEN json_type(json_extract(body, '$.daily.sunrise[0]')) = 'VARCHAR' THEN json_extract_string(body, '$.daily.sunrise[0]') END) = '' THEN NULL WHEN regexp_matches((CASE WHEN json_type(json_extract(body, '$.daily.sunrise[0]')) = 'VARCHAR' THEN json_extract_string(body, '$.daily.sunrise[0]') END), '[T ][0-9]{2}:[0-9]{2}.*(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN TRY_CAST((CASE WHEN json_type(json_extract(body, '$.daily.sunrise[0]')) = 'VARCHAR' THEN json_extract_string(body, '$.daily.sunrise[0]') END) AS TIMESTAMPTZ) ELSE TRY_CAST((CASE WHEN json_type(json_extract(body, '$.daily.sunrise[0]')) = 'VARCHAR' THEN json_extract_string(body, '$.daily.sunrise[0]') END) AS TIMESTAMP) AT TIME ZONE 'Africa/Johannesburg' END AS sunrise,
           CASE WHEN (CASE WHEN json_type(json_extract(body, '$.daily.sunset[0]')) = 'VARCHAR' THEN json_extract_string(body, '$.daily.sunset[0]') END) IS NULL OR (CASE WHEN json_type(json_extract(body, '$.daily.sunset[0]')) = 'VARCHAR' THEN json_extract_string(body, '$.daily.sunset[0]') END) = '' THEN NULL WHEN regexp_matches((CASE WHEN json_type(json_extract(body, '$.daily.sunset[0]')) = 'VARCHAR' THEN json_extract_string(body, '$.daily.sunset[0]') END), '[T ][0-9]{2}:[0-9]{2}.*(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN TRY_CAST((CASE WHEN json_type(json_extract(body, '$.daily.sunset[0]')) = 'VARCHAR' THEN json_extract_string(body, '$.daily.sunset[0]') END) AS TIMESTAMPTZ) ELSE TRY_CAST((CASE WHEN json_type(json_extract(body, '$.daily.sunset[0]')) = 'VARCHAR' THEN json_extract_string(body, '$.daily.sunset[0]') END) AS TIMESTAMP) AT TIME ZONE 'Africa/Johannesburg' END AS sunset
    FROM x
)
SELECT time, site_name, temp_c, feels_like_c, cloud_cover, precipitation, wind_speed, wind_direction, humidity, weather_code,
       uv_index, sunrise, sunset, solar_rad, coalesce(is_day_int <> 0, false) AS is_day
FROM t
WHERE NOT coalesce(CASE json_type(err) WHEN 'BOOLEAN' THEN err ->> '$' = 'true' WHEN 'VARCHAR' THEN length(err ->> '$') > 0 WHEN 'BIGINT' THEN TRY_CAST(err ->> '$' AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN TRY_CAST(err ->> '$' AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN TRY_CAST(err ->> '$' AS DOUBLE) <> 0 WHEN 'ARRAY' THEN json_array_length(err) > 0 WHEN 'OBJECT' THEN CAST(err AS VARCHAR) <> '{}' ELSE false END, false)
  AND (cur IS NULL OR json_type(cur) = 'OBJECT')
  AND (daily IS NULL OR json_type(daily) = 'OBJECT')
  AND NOT ((x_temp_c IS NOT NULL AND json_type(x_temp_c) <> 'NULL' AND temp_c IS NULL) OR (x_feels_like_c IS NOT NULL AND json_type(x_feels_like_c) <> 'NULL' AND feels_like_c IS NULL) OR (x_precipitation IS NOT NULL AND json_type(x_precipitation) <> 'NULL' AND precipitation IS NULL) OR (x_wind_speed IS NOT NULL AND json_type(x_wind_speed) <> 'NULL' AND wind_speed IS NULL) OR (x_uv_index IS NOT NULL AND json_type(x_uv_index) <> 'NULL' AND uv_index IS NULL) OR (x_solar_rad IS NOT NULL AND json_type(x_solar_rad) <> 'NULL' AND solar_rad IS NULL) OR (x_cloud_cover IS NOT NULL AND json_type(x_cloud_cover) <> 'NULL' AND cloud_cover IS NULL) OR (x_wind_direction IS NOT NULL AND json_type(x_wind_direction) <> 'NULL' AND wind_direction IS NULL) OR (x_humidity IS NOT NULL AND json_type(x_humidity) <> 'NULL' AND humidity IS NULL) OR (x_weather_code IS NOT NULL AND json_type(x_weather_code) <> 'NULL' AND weather_code IS NULL) OR (x_is_day IS NOT NULL AND json_type(x_is_day) <> 'NULL' AND is_day_int IS NULL))), newest AS (SELECT site_name, max(time) AS newest FROM weather_readings GROUP BY site_name),
t AS (SELECT DISTINCT site_name, time FROM p LEFT JOIN newest USING (site_name) WHERE newest IS NULL OR time >= newest + INTERVAL 900 SECOND),
chain(site_name, time, k) AS (
    SELECT site_name, min(time), 1 FROM t GROUP BY site_name
    UNION ALL
    SELECT site_name, time, k FROM (
        SELECT c.site_name,
               (SELECT min(t.time) FROM t WHERE t.site_name = c.site_name AND t.time >= c.time + INTERVAL 900 SECOND) AS time,
               c.k + 1 AS k
        FROM chain c
    ) WHERE time IS NOT NULL
), one AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_name, time ORDER BY temp_c ASC NULLS FIRST, feels_like_c ASC NULLS FIRST, cloud_cover ASC NULLS FIRST, precipitation ASC NULLS FIRST, wind_speed ASC NULLS FIRST, wind_direction ASC NULLS FIRST, humidity ASC NULLS FIRST, weather_code ASC NULLS FIRST, uv_index ASC NULLS FIRST, sunrise ASC NULLS FIRST, sunset ASC NULLS FIRST, solar_rad ASC NULLS FIRST, is_day ASC NULLS FIRST) AS rn FROM p) WHERE rn = 1
)
SELECT time, site_name, temp_c, feels_like_c, cloud_cover, precipitation, wind_speed, wind_direction, humidity, weather_code, uv_index, sunrise, sunset, solar_rad, is_day FROM weather_readings
UNION ALL
SELECT one.time, one.site_name, one.temp_c, one.feels_like_c, one.cloud_cover, one.precipitation, one.wind_speed, one.wind_direction, one.humidity, one.weather_code, one.uv_index, one.sunrise, one.sunset, one.solar_rad, one.is_day FROM one JOIN chain USING (site_name, time)
