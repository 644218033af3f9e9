-- Typed images of each code's latest capture: first IMAGE promoted to MAIN, >= 6 IMAGE left, menus of >= 6.
WITH latest AS (
  SELECT t.* FROM photo_tiles t
  JOIN (SELECT code, max(fetched_at) AS m FROM photo_tiles GROUP BY code) x ON t.code = x.code AND t.fetched_at = x.m),
u AS (
  SELECT code, tab, pos, CASE WHEN strpos(style, 'url("') > 0 THEN substr(style, strpos(style, 'url("') + 5) END AS after
  FROM latest WHERE media = 'photo'),
v AS (SELECT *, CASE WHEN strpos(after, '")') > 0 THEN split_part(after, '")', 1) END AS url FROM u),
typed AS (
  SELECT code, CASE WHEN tab = 'all' THEN 'IMAGE' ELSE 'MENU' END AS type, pos,
         CASE WHEN strpos(url, '=') > 0 THEN split_part(url, '=', 1) || '=s0' ELSE url END AS image
  FROM v WHERE contains(url, 'placecdn.test/p/') AND tab IN ('all', 'menu')),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY code, type ORDER BY pos, image) AS n,
         count(*) FILTER (WHERE type = 'IMAGE') OVER (PARTITION BY code) AS n_image,
         count(*) FILTER (WHERE type = 'MENU') OVER (PARTITION BY code) AS n_menu
  FROM typed)
SELECT code, CASE WHEN type = 'IMAGE' AND n = 1 THEN 'MAIN' ELSE type END AS type, pos, image
FROM numbered
WHERE n_image - 1 >= 6 AND (type <> 'MENU' OR n_menu >= 6)
