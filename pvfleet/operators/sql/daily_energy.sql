-- Per site and local day of the 14-day window: end-of-day counters combined across inverters.
WITH rows AS (
    SELECT *, CAST(time AT TIME ZONE 'Africa/Johannesburg' AS DATE) AS local_date
    FROM solar_readings
    WHERE time > TIMESTAMPTZ '2024-01-27 10:30:00+00'
      AND time <= TIMESTAMPTZ '2024-02-10 10:30:00+00'
      AND daily_pv_energy IS NOT NULL
), last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY site_name, inverter_name, local_date
            ORDER BY time DESC, grid_power DESC NULLS LAST, load_power DESC NULLS LAST,
                     battery_power DESC NULLS LAST, daily_pv_energy DESC NULLS LAST,
                     daily_load_energy DESC NULLS LAST, daily_grid_import DESC NULLS LAST,
                     daily_battery_charge DESC NULLS LAST, daily_battery_discharge DESC NULLS LAST
        ) AS rn
        FROM rows
    ) WHERE rn = 1
)
SELECT site_name,
       strftime(local_date, '%Y-%m-%d') AS day,
       sum(daily_pv_energy) AS pv,
       max(daily_load_energy) AS load,
       max(daily_grid_import) AS grid,
       sum(daily_battery_charge) AS chg,
       sum(daily_battery_discharge) AS dis
FROM last
GROUP BY site_name, local_date
