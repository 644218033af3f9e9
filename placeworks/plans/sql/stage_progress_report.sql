-- Per stage: distinct valid source codes, how many a rerun skips, how many are pending, failed ledger rows.
WITH src AS (
  SELECT 'profile' AS stage, code FROM place_profiles UNION ALL
  SELECT 'gallery', code FROM photo_tiles UNION ALL
  SELECT 'reviews', code FROM review_feed UNION ALL
  SELECT 'features', code FROM about_items UNION ALL
  SELECT 'faq', code FROM (SELECT DISTINCT ON (thread_id, pos) * FROM faq_blocks) UNION ALL
  SELECT 'geocode', code FROM geo_components UNION ALL
  SELECT CASE kind WHEN 'overview' THEN 'overview' WHEN 'photo' THEN 'photo_copy' WHEN 'menu' THEN 'menu_copy' END, code
  FROM completions WHERE kind IN ('overview', 'photo', 'menu')),
keys AS (SELECT DISTINCT stage, code FROM src WHERE length(code) = 36),
done AS (
  SELECT DISTINCT stage, key FROM run_ledger
  WHERE key IS NOT NULL AND (stage NOT IN ('overview', 'photo_copy', 'menu_copy') OR status = 'success')),
counts AS (
  SELECT k.stage, count(*) AS total, count(*) FILTER (WHERE d.key IS NULL) AS pending
  FROM keys k LEFT JOIN done d ON d.stage = k.stage AND d.key = k.code GROUP BY k.stage),
failed AS (SELECT stage, count(*) AS n FROM run_ledger WHERE status = 'failed' GROUP BY stage),
stages AS (
  SELECT unnest(['profile', 'gallery', 'reviews', 'features', 'faq', 'geocode', 'overview', 'photo_copy',
                 'menu_copy']) AS stage)
SELECT s.stage, coalesce(c.total, 0) AS total, coalesce(c.total - c.pending, 0) AS skipped,
       coalesce(c.pending, 0) AS pending, coalesce(f.n, 0) AS failed_rows
FROM stages s LEFT JOIN counts c ON c.stage = s.stage LEFT JOIN failed f ON f.stage = s.stage
