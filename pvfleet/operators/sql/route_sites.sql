-- Enabled sites in polling order: vendor, then site name.
SELECT site_name, source_type, CAST(row_number() OVER (ORDER BY source_type, site_name) AS INTEGER) AS position
FROM sites WHERE enabled
