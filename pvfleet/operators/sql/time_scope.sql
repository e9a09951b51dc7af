-- Readings of today's scope ending at the snapshot instant.
SELECT time, site_name, source_type, inverter_name, inverter_sn, pv1_voltage, pv1_current, pv1_power, pv2_voltage, pv2_current, pv2_power, battery_voltage, battery_current, battery_power, battery_soc, battery_temp, grid_voltage, grid_frequency, grid_power, grid_current, load_power, load_voltage, inverter_temp, dc_temp, daily_pv_energy, total_pv_energy, daily_battery_charge, daily_battery_discharge, daily_grid_import, daily_grid_export, daily_load_energy, poll_duration_ms, poll_success, ct_power, ct_load_power FROM solar_readings WHERE time >= TIMESTAMPTZ '2024-02-09 22:00:00+00' AND time <= TIMESTAMPTZ '2024-02-10 10:30:00+00'
