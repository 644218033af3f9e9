-- Feature rows of pending codes' latest About capture.
WITH src AS (
  SELECT * FROM about_items WHERE length(code) = 36
    AND code NOT IN (SELECT key FROM run_ledger WHERE stage = 'features' AND key IS NOT NULL)),
latest AS (
  SELECT DISTINCT s.code, s.section, s.pos, s.item FROM src s
  JOIN (SELECT code, max(fetched_at) AS m FROM src GROUP BY code) x ON s.code = x.code AND s.fetched_at = x.m)
SELECT code, coalesce(section, 'Amenities') AS main_feature,
       regexp_replace(item, '^\s+|\s+$', '', 'g') AS feature, pos
FROM latest WHERE item IS NOT NULL AND regexp_replace(item, '^\s+|\s+$', '', 'g') <> ''
