-- FAQ id of each valid code's latest profile URL; codes without one are dropped.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC) AS rn
    FROM place_profiles WHERE length(code) = 36)
  WHERE rn = 1),
f AS (
  SELECT code, map_url,
         CASE WHEN strpos(map_url, '!1s') > 0 THEN split_part(substr(map_url, strpos(map_url, '!1s') + 3), '!', 1) END
           AS faq_id
  FROM latest)
SELECT * FROM f WHERE faq_id IS NOT NULL AND faq_id <> ''
