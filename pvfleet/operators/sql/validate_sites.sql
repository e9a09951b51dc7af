-- Proposed inserts checked for required fields, vendor and a unique name.
WITH c AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS copy FROM site_changes WHERE op = 'insert') WHERE copy = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY site_name, coalesce(display_name IS NOT NULL AND source_type IN ('deye', 'sunsynk'), false) ORDER BY changed_at, change_id) AS rk,
           site_name IN (SELECT site_name FROM sites) AS exists_already
    FROM c
), reasons AS (
    SELECT change_id, site_name,
        CASE WHEN display_name IS NULL THEN 'missing display_name'
             WHEN source_type IS NULL THEN 'missing source_type'
             WHEN source_type NOT IN ('deye', 'sunsynk') THEN 'bad source_type'
             WHEN exists_already OR rk > 1 THEN 'duplicate site_name' END AS reason
    FROM ranked
)
SELECT change_id, site_name, reason IS NULL AS valid, reason FROM reasons
