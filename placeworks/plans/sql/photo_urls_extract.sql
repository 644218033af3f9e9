-- Canonical full-size URL of each gallery photo tile.
WITH u AS (
  SELECT code, tab, pos, fetched_at,
         CASE WHEN strpos(style, 'url("') > 0 THEN substr(style, strpos(style, 'url("') + 5) END AS after
  FROM photo_tiles WHERE media = 'photo'),
v AS (SELECT *, CASE WHEN strpos(after, '")') > 0 THEN split_part(after, '")', 1) END AS url FROM u)
SELECT code, tab, pos, fetched_at,
       CASE WHEN strpos(url, '=') > 0 THEN split_part(url, '=', 1) || '=s0' ELSE url END AS image
FROM v WHERE contains(url, 'placecdn.test/p/')
