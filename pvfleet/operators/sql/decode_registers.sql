-- Each register poll's words decoded by the register map.
SELECT time,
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
FROM register_polls
