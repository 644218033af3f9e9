-- Keys encoded in each distinct place URL.
WITH u AS (SELECT DISTINCT map_url FROM place_profiles WHERE map_url IS NOT NULL),
k AS (
  SELECT map_url,
    regexp_matches(map_url, '3d(-?\d+\.\d+).*?4d(-?\d+\.\d+)') AS has34,
    regexp_matches(map_url, '@(-?\d+\.\d+),(-?\d+\.\d+)') AS hasat,
    CASE WHEN strpos(map_url, '/place/') > 0
         THEN split_part(substr(map_url, strpos(map_url, '/place/') + 7), '/', 1) END AS slug
  FROM u)
SELECT map_url,
  CASE WHEN has34 THEN CAST(regexp_extract(map_url, '3d(-?\d+\.\d+).*?4d(-?\d+\.\d+)', 1) AS DOUBLE)
       WHEN hasat THEN CAST(regexp_extract(map_url, '@(-?\d+\.\d+),(-?\d+\.\d+)', 1) AS DOUBLE) END AS latitude,
  CASE WHEN has34 THEN CAST(regexp_extract(map_url, '3d(-?\d+\.\d+).*?4d(-?\d+\.\d+)', 2) AS DOUBLE)
       WHEN hasat THEN CAST(regexp_extract(map_url, '@(-?\d+\.\d+),(-?\d+\.\d+)', 2) AS DOUBLE) END AS longitude,
  CASE WHEN strpos(map_url, '!1s') > 0 THEN split_part(substr(map_url, strpos(map_url, '!1s') + 3), '!', 1) END AS faq_id,
  nullif(regexp_extract(map_url, '(0x[0-9A-Fa-f]+:0x[0-9A-Fa-f]+)', 1), '') AS feature_id,
  slug,
  url_decode(replace(slug, '+', ' ')) AS slug_decoded,
  CASE WHEN regexp_matches(map_url, '[?&]hl=') THEN regexp_extract(map_url, '[?&]hl=([^&#]*)', 1) ELSE 'en' END AS lang
FROM k
