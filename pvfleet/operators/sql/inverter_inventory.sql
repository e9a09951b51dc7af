-- Configured inverters of enabled register-polled sites, unconfirmed serials skipped.
SELECT site_name, CAST(pos - 1 AS INTEGER) AS position, inv.name AS inverter_name, inv.ip, inv.dongle_serial, inv.inverter_sn
FROM (
    SELECT site_name, unnest(inverters) AS inv, unnest(generate_series(1, len(inverters))) AS pos
    FROM sites WHERE enabled AND source_type = 'deye' AND inverters IS NOT NULL AND len(inverters) > 0
)
WHERE inv.inverter_sn IS NULL OR NOT starts_with(inv.inverter_sn, 'CONFIRM')
