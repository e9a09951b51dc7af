-- Decoded polls of eligible inverters of enabled register-polled sites; rows that cannot be stored are refused.
WITH d AS (SELECT row_number() OVER () AS rid, * FROM (SELECT time,
       site_name,
       inverter_name,
       TRY_CAST(CAST(registers[109] AS DECIMAL(18,0)) * CAST(0.10 AS DECIMAL(4,2)) AS DECIMAL(7,2)) AS pv1_voltage,
       TRY_CAST(CAST(registers[110] AS DECIMAL(18,0)) * CAST(0.10 AS DECIMAL(4,2)) AS DECIMAL(7,2)) AS pv1_current,
       TRY_CAST(CAST((CASE WHEN registers[186] > 32767 THEN registers[186] - 65536 ELSE registers[186] END) AS DECIMAL(18,0)) * CAST(1.00 AS DECIMAL(4,2)) AS DECIMAL(9,2)) AS pv1_power,
       TRY_CAST(CAST(registers[111] AS DECIMAL(18,0)) * CAST(0.10 AS DECIMAL(4,2)) AS DECIMAL(7,2)) AS pv2_voltage,
       TRY_CAST(CAST(registers[112] AS DECIMAL(18,0)) * CAST(0.10 AS DECIMAL(4,2)) AS DECIMAL(7,2)) AS pv2_current,
       TRY_CAST(CAST((CASE WHEN registers[187] > 32767 THEN registers[187] - 65536 ELSE registers[187] END) AS DECIMAL(18,0)) * CAST(1.00 AS DECIMAL(4,2)) AS DECIMAL(9,2)) AS pv2_power,
       TRY_CAST(CAST(registers[183] AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(4,2)) AS DECIMAL(7,2)) AS battery_voltage,
       TRY_CAST(CAST((CASE WHEN registers[191] > 32767 THEN registers[191] - 65536 ELSE registers[191] END) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(4,2)) AS DECIMAL(7,2)) AS battery_current,
       TRY_CAST(CAST((CASE WHEN registers[190] > 32767 THEN registers[190] - 65536 ELSE registers[190] END) AS DECIMAL(18,0)) * CAST(1.00 AS DECIMAL(4,2)) AS DECIMAL(9,2)) AS battery_power,
       TRY_CAST(CAST(registers[184] AS DECIMAL(18,0)) * CAST(1.00 AS DECIMAL(4,2)) AS DECIMAL(5,1)) AS battery_soc,
       TRY_CAST(CASE WHEN (CASE WHEN registers[182] > 1000 THEN registers[182] - 1000 WHEN registers[182] > 900 THEN 0 ELSE registers[182] END) = 0 THEN NULL ELSE CAST((CASE WHEN registers[182] > 1000 THEN registers[182] - 1000 WHEN registers[182] > 900 THEN 0 ELSE registers[182] END) AS DECIMAL(18,0)) * CAST(0.10 AS DECIMAL(4,2)) END AS DECIMAL(5,1)) AS battery_temp,
       TRY_CAST(CAST(registers[150] AS DECIMAL(18,0)) * CAST(0.10 AS DECIMAL(4,2)) AS DECIMAL(7,2)) AS grid_voltage,
       TRY_CAST(CAST(registers[79] AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(4,2)) AS DECIMAL(6,3)) AS grid_frequency,
       TRY_CAST(CAST((CASE WHEN registers[169] > 32767 THEN registers[169] - 65536 ELSE registers[169] END) AS DECIMAL(18,0)) * CAST(1.00 AS DECIMAL(4,2)) AS DECIMAL(9,2)) AS grid_power,
       TRY_CAST(CAST((CASE WHEN registers[160] > 32767 THEN registers[160] - 65536 ELSE registers[160] END) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(4,2)) AS DECIMAL(7,2)) AS grid_current,
       TRY_CAST(CAST(registers[178] AS DECIMAL(18,0)) * CAST(1.00 AS DECIMAL(4,2)) AS DECIMAL(9,2)) AS load_power,
       TRY_CAST(CAST(registers[154] AS DECIMAL(18,0)) * CAST(0.10 AS DECIMAL(4,2)) AS DECIMAL(7,2)) AS load_voltage,
       TRY_CAST(CAST((CASE WHEN registers[90] > 1000 THEN registers[90] - 1000 WHEN registers[90] > 900 THEN 0 ELSE registers[90] END) AS DECIMAL(18,0)) * CAST(0.10 AS DECIMAL(4,2)) AS DECIMAL(5,1)) AS inverter_temp,
       TRY_CAST(CAST((CASE WHEN registers[91] > 1000 THEN registers[91] - 1000 WHEN registers[91] > 900 THEN 0 ELSE registers[91] END) AS DECIMAL(18,0)) * CAST(0.10 AS DECIMAL(4,2)) AS DECIMAL(5,1)) AS dc_temp,
       TRY_CAST(CAST(registers[108] AS DECIMAL(18,0)) * CAST(0.10 AS DECIMAL(4,2)) AS DECIMAL(9,2)) AS daily_pv_energy,
       TRY_CAST(CAST(registers[68] AS DECIMAL(18,0)) * CAST(0.10 AS DECIMAL(4,2)) AS DECIMAL(12,2)) AS total_pv_energy,
       TRY_CAST(CAST(registers[70] AS DECIMAL(18,0)) * CAST(0.10 AS DECIMAL(4,2)) AS DECIMAL(9,2)) AS daily_battery_charge,
       TRY_CAST(CAST(registers[71] AS DECIMAL(18,0)) * CAST(0.10 AS DECIMAL(4,2)) AS DECIMAL(9,2)) AS daily_battery_discharge,
       TRY_CAST(CAST(registers[76] AS DECIMAL(18,0)) * CAST(0.10 AS DECIMAL(4,2)) AS DECIMAL(9,2)) AS daily_grid_import,
       TRY_CAST(CAST(registers[77] AS DECIMAL(18,0)) * CAST(0.10 AS DECIMAL(4,2)) AS DECIMAL(9,2)) AS daily_grid_export,
       TRY_CAST(CAST(registers[84] AS DECIMAL(18,0)) * CAST(0.10 AS DECIMAL(4,2)) AS DECIMAL(9,2)) AS daily_load_energy,
       poll_duration_ms,
       TRY_CAST(CAST((CASE WHEN registers[172] > 32767 THEN registers[172] - 65536 ELSE registers[172] END) AS DECIMAL(18,0)) * CAST(1.00 AS DECIMAL(4,2)) AS DECIMAL(9,2)) AS ct_power,
       TRY_CAST(CAST((CASE WHEN registers[167] > 32767 THEN registers[167] - 65536 ELSE registers[167] END) AS DECIMAL(18,0)) * CAST(1.00 AS DECIMAL(4,2)) AS DECIMAL(9,2)) AS ct_load_power,
       list_bool_and(list_transform([186, 187, 190, 169, 172, 167, 184, 178, 109, 110, 111, 112, 150, 154, 108, 70, 71, 76, 77, 84, 68, 182, 90, 91, 191, 160, 183, 79], lambda a: map_contains(registers, a))) AS poll_success
FROM (SELECT * FROM register_polls))),
p AS (SELECT row_number() OVER () AS rid, * FROM register_polls),
a AS (WITH entries AS (
    SELECT site_name, source_type, inv.name AS inverter_name, inv.inverter_sn, inv.dongle_serial, pos
    FROM (
        SELECT site_name, source_type, unnest(inverters) AS inv, unnest(generate_series(1, len(inverters))) AS pos
        FROM sites WHERE enabled AND inverters IS NOT NULL AND len(inverters) > 0
    )
    WHERE inv.inverter_sn IS NULL OR NOT starts_with(inv.inverter_sn, 'CONFIRM')
), first_entry AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY site_name, inverter_name ORDER BY pos) AS rn FROM entries
    ) WHERE rn = 1
)
SELECT p.rid, p.time, p.site_name, p.inverter_name, e.inverter_sn, e.dongle_serial, e.source_type
FROM (SELECT row_number() OVER () AS rid, * FROM register_polls) p JOIN first_entry e ON p.site_name = e.site_name AND p.inverter_name = e.inverter_name
)
SELECT d.time, d.site_name, 'deye' AS source_type, d.inverter_name, a.inverter_sn, d.pv1_voltage, d.pv1_current, d.pv1_power, d.pv2_voltage, d.pv2_current, d.pv2_power, d.battery_voltage, d.battery_current, d.battery_power, d.battery_soc, d.battery_temp, d.grid_voltage, d.grid_frequency, d.grid_power, d.grid_current, d.load_power, d.load_voltage, d.inverter_temp, d.dc_temp, d.daily_pv_energy, d.total_pv_energy, d.daily_battery_charge, d.daily_battery_discharge, d.daily_grid_import, d.daily_grid_export, d.daily_load_energy, d.poll_duration_ms, d.poll_success, d.ct_power, d.ct_load_power
FROM a JOIN d ON a.rid = d.rid
WHERE a.source_type = 'deye' AND a.inverter_sn IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.rid = a.rid AND ((registers[186] IS NOT NULL AND d.pv1_power IS NULL AND NOT (d.pv1_power IS NULL AND 'pv1_power' = 'battery_temp')) OR (registers[187] IS NOT NULL AND d.pv2_power IS NULL AND NOT (d.pv2_power IS NULL AND 'pv2_power' = 'battery_temp')) OR (registers[190] IS NOT NULL AND d.battery_power IS NULL AND NOT (d.battery_power IS NULL AND 'battery_power' = 'battery_temp')) OR (registers[169] IS NOT NULL AND d.grid_power IS NULL AND NOT (d.grid_power IS NULL AND 'grid_power' = 'battery_temp')) OR (registers[172] IS NOT NULL AND d.ct_power IS NULL AND NOT (d.ct_power IS NULL AND 'ct_power' = 'battery_temp')) OR (registers[167] IS NOT NULL AND d.ct_load_power IS NULL AND NOT (d.ct_load_power IS NULL AND 'ct_load_power' = 'battery_temp')) OR (registers[184] IS NOT NULL AND d.battery_soc IS NULL AND NOT (d.battery_soc IS NULL AND 'battery_soc' = 'battery_temp')) OR (registers[178] IS NOT NULL AND d.load_power IS NULL AND NOT (d.load_power IS NULL AND 'load_power' = 'battery_temp')) OR (registers[109] IS NOT NULL AND d.pv1_voltage IS NULL AND NOT (d.pv1_voltage IS NULL AND 'pv1_voltage' = 'battery_temp')) OR (registers[110] IS NOT NULL AND d.pv1_current IS NULL AND NOT (d.pv1_current IS NULL AND 'pv1_current' = 'battery_temp')) OR (registers[111] IS NOT NULL AND d.pv2_voltage IS NULL AND NOT (d.pv2_voltage IS NULL AND 'pv2_voltage' = 'battery_temp')) OR (registers[112] IS NOT NULL AND d.pv2_current IS NULL AND NOT (d.pv2_current IS NULL AND 'pv2_current' = 'battery_temp')) OR (registers[150] IS NOT NULL AND d.grid_voltage IS NULL AND NOT (d.grid_voltage IS NULL AND 'grid_voltage' = 'battery_temp')) OR (registers[154] IS NOT NULL AND d.load_voltage IS NULL AND NOT (d.load_voltage IS NULL AND 'load_voltage' = 'battery_temp')) OR (registers[108] IS NOT NULL AND d.daily_pv_energy IS NULL AND NOT (d.daily_pv_energy IS NULL AND 'daily_pv_energy' = 'battery_temp')) OR (registers[70] IS NOT NULL AND d.daily_battery_charge IS NULL AND NOT (d.daily_battery_charge IS NULL AND 'daily_battery_charge' = 'battery_temp')) OR (registers[71] IS NOT NULL AND d.daily_battery_discharge IS NULL AND NOT (d.daily_battery_discharge IS NULL AND 'daily_battery_discharge' = 'battery_temp')) OR (registers[76] IS NOT NULL AND d.daily_grid_import IS NULL AND NOT (d.daily_grid_import IS NULL AND 'daily_grid_import' = 'battery_temp')) OR (registers[77] IS NOT NULL AND d.daily_grid_export IS NULL AND NOT (d.daily_grid_export IS NULL AND 'daily_grid_export' = 'battery_temp')) OR (registers[84] IS NOT NULL AND d.daily_load_energy IS NULL AND NOT (d.daily_load_energy IS NULL AND 'daily_load_energy' = 'battery_temp')) OR (registers[68] IS NOT NULL AND d.total_pv_energy IS NULL AND NOT (d.total_pv_energy IS NULL AND 'total_pv_energy' = 'battery_temp')) OR (registers[182] IS NOT NULL AND d.battery_temp IS NULL AND NOT (d.battery_temp IS NULL AND 'battery_temp' = 'battery_temp')) OR (registers[90] IS NOT NULL AND d.inverter_temp IS NULL AND NOT (d.inverter_temp IS NULL AND 'inverter_temp' = 'battery_temp')) OR (registers[91] IS NOT NULL AND d.dc_temp IS NULL AND NOT (d.dc_temp IS NULL AND 'dc_temp' = 'battery_temp')) OR (registers[191] IS NOT NULL AND d.battery_current IS NULL AND NOT (d.battery_current IS NULL AND 'battery_current' = 'battery_temp')) OR (registers[160] IS NOT NULL AND d.grid_current IS NULL AND NOT (d.grid_current IS NULL AND 'grid_current' = 'battery_temp')) OR (registers[183] IS NOT NULL AND d.battery_voltage IS NULL AND NOT (d.battery_voltage IS NULL AND 'battery_voltage' = 'battery_temp')) OR (registers[79] IS NOT NULL AND d.grid_frequency IS NULL AND NOT (d.grid_frequency IS NULL AND 'grid_frequency' = 'battery_temp'))))
