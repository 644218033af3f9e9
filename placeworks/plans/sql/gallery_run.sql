-- Published gallery: MAIN + up to 29 IMAGE from general photos, up to 30 MENU photos.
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
    AND NOT EXISTS (SELECT 1 FROM owner o WHERE o.code = u.code AND o.image = u.image)),
menu AS (
  SELECT u.* FROM urls u WHERE tab = 'menu'
    AND NOT EXISTS (SELECT 1 FROM owner o WHERE o.code = u.code AND o.image = u.image)
    AND NOT EXISTS (SELECT 1 FROM general g WHERE g.code = u.code AND g.image = u.image)),
gn AS (SELECT code, image, row_number() OVER (PARTITION BY code ORDER BY pos, image) AS n,
              count(*) OVER (PARTITION BY code) AS cnt FROM general),
mn AS (SELECT code, image, row_number() OVER (PARTITION BY code ORDER BY pos, image) AS n,
              count(*) OVER (PARTITION BY code) AS cnt FROM menu),
has_menu AS (SELECT DISTINCT code FROM latest WHERE tab = 'menu'),
kept AS (SELECT DISTINCT code FROM gn WHERE cnt > 6)
SELECT g.code, CASE WHEN n = 1 THEN 'MAIN' ELSE 'IMAGE' END AS type,
       CAST(CASE WHEN n = 1 THEN 1 ELSE n - 1 END AS INTEGER) AS pos, image,
       CASE WHEN g.code IN (SELECT code FROM has_menu) THEN 'x' ELSE '' END AS menu_check
FROM gn g WHERE cnt > 6 AND n <= 30
UNION ALL
SELECT m.code, 'MENU' AS type, CAST(n AS INTEGER) AS pos, image,
       CASE WHEN m.code IN (SELECT code FROM has_menu) THEN 'x' ELSE '' END AS menu_check
FROM mn m WHERE cnt >= 6 AND n <= 30 AND m.code IN (SELECT code FROM kept)
