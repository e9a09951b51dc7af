-- Enabled sites in display order (then name); position 1 is the default site.
SELECT site_name AS name, display_name AS display,
       CAST(row_number() OVER (ORDER BY display_name, site_name) AS INTEGER) AS position,
       row_number() OVER (ORDER BY display_name, site_name) = 1 AS is_default
FROM sites WHERE enabled
