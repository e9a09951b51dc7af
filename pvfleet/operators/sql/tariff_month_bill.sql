-- This month's grid-import bill per enabled site under every tariff, floored at 0.
WITH grid AS (
    SELECT s.site_name, CAST(coalesce(round_even(m.grid, 1), 0) AS DECIMAL(12,1)) AS kwh
    FROM (SELECT site_name FROM sites WHERE enabled) s
    LEFT JOIN (
        SELECT site_name, sum(day_max) AS grid FROM (
            SELECT site_name, CAST(time AT TIME ZONE 'Africa/Johannesburg' AS DATE) AS d, max(daily_grid_import) AS day_max
            FROM solar_readings
            WHERE time >= TIMESTAMPTZ '2024-01-31 22:00:00+00' AND time <= TIMESTAMPTZ '2024-02-10 10:30:00+00'
              AND daily_grid_import BETWEEN 0.01 AND 9000
            GROUP BY site_name, d
        ) GROUP BY site_name
    ) m USING (site_name)
), blocks AS (SELECT DISTINCT * FROM tariff_blocks)
SELECT g.site_name,
       '2024-02' AS month,
       b.tariff,
       CAST(g.kwh AS DOUBLE) AS grid_kwh,
       CAST(greatest(0, CASE WHEN g.kwh <= 0 THEN 0
            ELSE sum(b.rate * greatest(0, least(g.kwh, coalesce(b.hi, g.kwh)) - b.lo) * b.vat) END) AS DOUBLE) AS bill_r
FROM grid g CROSS JOIN blocks b
GROUP BY g.site_name, b.tariff, g.kwh
