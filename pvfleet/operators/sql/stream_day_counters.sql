-- Newest counter row per inverter and local day, rows without a PV counter ignored.
SELECT site_name, inverter_name, local_date, time, daily_pv_energy, daily_load_energy, daily_grid_import, daily_battery_charge, daily_battery_discharge
FROM (
    SELECT *, CAST(time AT TIME ZONE 'Africa/Johannesburg' AS DATE) AS local_date,
           row_number() OVER (PARTITION BY site_name, inverter_name, CAST(time AT TIME ZONE 'Africa/Johannesburg' AS DATE) ORDER BY time DESC, grid_power DESC NULLS LAST, load_power DESC NULLS LAST, battery_power DESC NULLS LAST, daily_pv_energy DESC NULLS LAST, daily_load_energy DESC NULLS LAST, daily_grid_import DESC NULLS LAST, daily_battery_charge DESC NULLS LAST, daily_battery_discharge DESC NULLS LAST) AS rn
    FROM solar_readings WHERE daily_pv_energy IS NOT NULL
) WHERE rn = 1
