-- Distinct legacy rows tagged with the large site, whose (time, site, inverter) the readings lack.
SELECT * FROM (SELECT DISTINCT time, 'depot_central_01' AS site_name, 'deye' AS source_type, inverter_name, inverter_sn, pv1_voltage, pv1_current, pv1_power, pv2_voltage, pv2_current, pv2_power, battery_voltage, battery_current, battery_power, battery_soc, battery_temp, grid_voltage, grid_frequency, grid_power, grid_current, load_power, load_voltage, inverter_temp, dc_temp, daily_pv_energy, total_pv_energy, daily_battery_charge, daily_battery_discharge, daily_grid_import, daily_grid_export, daily_load_energy, poll_duration_ms, poll_success, ct_power, ct_load_power FROM legacy_readings) l
WHERE NOT EXISTS (SELECT 1 FROM solar_readings r WHERE r.time = l.time AND r.site_name = l.site_name AND r.inverter_name = l.inverter_name)
