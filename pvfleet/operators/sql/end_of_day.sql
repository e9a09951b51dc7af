-- The newest whole reading of each inverter per local day.
SELECT time, site_name, source_type, inverter_name, inverter_sn, pv1_voltage, pv1_current, pv1_power, pv2_voltage, pv2_current, pv2_power, battery_voltage, battery_current, battery_power, battery_soc, battery_temp, grid_voltage, grid_frequency, grid_power, grid_current, load_power, load_voltage, inverter_temp, dc_temp, daily_pv_energy, total_pv_energy, daily_battery_charge, daily_battery_discharge, daily_grid_import, daily_grid_export, daily_load_energy, poll_duration_ms, poll_success, ct_power, ct_load_power, local_date FROM (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY site_name, inverter_name, local_date ORDER BY time DESC, grid_power DESC NULLS LAST, load_power DESC NULLS LAST, battery_power DESC NULLS LAST, site_name DESC NULLS LAST, source_type DESC NULLS LAST, inverter_name DESC NULLS LAST, inverter_sn DESC NULLS LAST, pv1_voltage DESC NULLS LAST, pv1_current DESC NULLS LAST, pv1_power DESC NULLS LAST, pv2_voltage DESC NULLS LAST, pv2_current DESC NULLS LAST, pv2_power DESC NULLS LAST, battery_voltage DESC NULLS LAST, battery_current DESC NULLS LAST, battery_soc DESC NULLS LAST, battery_temp DESC NULLS LAST, grid_voltage DESC NULLS LAST, grid_frequency DESC NULLS LAST, grid_current DESC NULLS LAST, load_voltage DESC NULLS LAST, inverter_temp DESC NULLS LAST, dc_temp DESC NULLS LAST, daily_pv_energy DESC NULLS LAST, total_pv_energy DESC NULLS LAST, daily_battery_charge DESC NULLS LAST, daily_battery_discharge DESC NULLS LAST, daily_grid_import DESC NULLS LAST, daily_grid_export DESC NULLS LAST, daily_load_energy DESC NULLS LAST, poll_duration_ms DESC NULLS LAST, poll_success DESC NULLS LAST, ct_power DESC NULLS LAST, ct_load_power DESC NULLS LAST, local_date DESC NULLS LAST) AS rn
        FROM (SELECT *, CAST(time AT TIME ZONE 'Africa/Johannesburg' AS DATE) AS local_date FROM solar_readings WHERE time <= TIMESTAMPTZ '2024-02-10 10:30:00+00')
    ) WHERE rn = 1
)
