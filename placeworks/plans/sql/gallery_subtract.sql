-- General photos minus owner photos, menu photos minus general and owner, of each code's latest capture.
WITH latest AS (
  SELECT DISTINCT ON (t.code, t.tab, t.pos) t.* FROM photo_tiles t
  JOIN (SELECT code, max(fetched_at) AS m FROM photo_tiles GROUP BY code) x ON t.code = x.code AND t.fetched_at = x.m),
u AS (
  SELECT code, tab, pos, CASE WHEN strpos(style, 'url("') > 0 THEN substr(style, strpos(style, 'url("') + 5) END AS after
  FROM latest WHERE media = 'photo'),
v AS (SELECT *, CASE WHEN strpos(after, '")') > 0 THEN split_part(after, '")', 1) END AS url FROM u),
urls AS (
  SELECT code, tab, pos, CASE WHEN strpos(url, '=') > 0 THEN split_part(url, '=', 1) || '=s0' ELSE url END AS image
  FROM v WHERE contains(url, 'placecdn.test/p/')),
owner AS (SELECT DISTINCT code, image FROM urls WHERE tab = 'owner'),
general AS (
  SELECT u.* FROM urls u WHERE tab = 'all'
    AND NOT EXISTS (SELECT 1 FROM owner o WHERE o.code = u.code AND o.image = u.image))
SELECT code, 'general' AS list, pos, image FROM general
UNION ALL
SELECT u.code, 'menu' AS list, u.pos, u.image FROM urls u WHERE tab = 'menu'
  AND NOT EXISTS (SELECT 1 FROM owner o WHERE o.code = u.code AND o.image = u.image)
  AND NOT EXISTS (SELECT 1 FROM general g WHERE g.code = u.code AND g.image = u.image)
