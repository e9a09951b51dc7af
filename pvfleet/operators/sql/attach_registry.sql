-- Register polls of eligible inverters with the first matching registry entry's serial and dongle.
WITH entries AS (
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
SELECT p.time, p.site_name, p.inverter_name, e.inverter_sn, e.dongle_serial, e.source_type
FROM register_polls p JOIN first_entry e ON p.site_name = e.site_name AND p.inverter_name = e.inverter_name
