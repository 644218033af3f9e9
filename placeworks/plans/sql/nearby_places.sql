-- The five nearest other published places within 10 km of each, by comparing all pairs.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC) AS rn
    FROM place_profiles WHERE length(code) = 36)
  WHERE rn = 1),
n AS (
  SELECT *,
    TRY_CAST(string_split(rating, ' ')[1] AS DOUBLE) AS r,
    CASE WHEN regexp_matches(replace(string_split(num_reviews, ' ')[1], ',', ''), '^\s*[+-]?\d+\s*$')
         THEN TRY_CAST(replace(string_split(num_reviews, ' ')[1], ',', '') AS BIGINT) END AS nr,
    coalesce(CASE WHEN regexp_matches(replace(string_split(num_image, ' ')[1], ',', ''), '^\s*[+-]?\d+\s*$')
                  THEN TRY_CAST(replace(string_split(num_image, ' ')[1], ',', '') AS INTEGER) END, 0) AS ni,
    CASE WHEN closed_label IS NOT NULL THEN 'Closed' ELSE replace(hours, '. Hide open hours for the week', '') END AS h,
    CASE WHEN regexp_matches(embed, 'src="[^"]*"') THEN regexp_extract(embed, 'src="([^"]*)"', 1) END AS e,
    regexp_matches(map_url, '3d(-?\d+\.\d+).*?4d(-?\d+\.\d+)') AS has34,
    regexp_matches(map_url, '@(-?\d+\.\d+),(-?\d+\.\d+)') AS hasat
  FROM latest),
published AS (
SELECT code,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    replace(regexp_replace(orignalname, '[®°™]', '', 'g'), '№', 'No'),
    '[⭐★☆✨ºª]|⚓\x{FE0F}|☀\x{FE0F}', '', 'g'),
    '[\x{1F300}-\x{1F5FF}\x{1F600}-\x{1F64F}\x{1F680}-\x{1F77F}\x{1F900}-\x{1F9FF}]', '', 'g'),
    '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]{2,}', ' ', 'g'),
    '^[\s\x{85}\x{A0}\x{3000}]+|[\s\x{85}\x{A0}\x{3000}]+$', '', 'g') AS orignalname,
  CASE WHEN has34 THEN CAST(regexp_extract(map_url, '3d(-?\d+\.\d+).*?4d(-?\d+\.\d+)', 1) AS DOUBLE)
       WHEN hasat THEN CAST(regexp_extract(map_url, '@(-?\d+\.\d+),(-?\d+\.\d+)', 1) AS DOUBLE) END AS ordinatex,
  CASE WHEN has34 THEN CAST(regexp_extract(map_url, '3d(-?\d+\.\d+).*?4d(-?\d+\.\d+)', 2) AS DOUBLE)
       WHEN hasat THEN CAST(regexp_extract(map_url, '@(-?\d+\.\d+),(-?\d+\.\d+)', 2) AS DOUBLE) END AS ordinatey
FROM n
WHERE e IS NOT NULL AND orignalname IS NOT NULL AND fulladdress IS NOT NULL AND r IS NOT NULL AND nr IS NOT NULL
  AND ni > 5 AND h IS DISTINCT FROM 'Closed'),
pairs AS (
  SELECT a.code, b.code AS neighbour, b.orignalname AS neighbour_name,
    CAST(round(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.ordinatex - a.ordinatex) / 2), 2)
      + cos(radians(a.ordinatex)) * cos(radians(b.ordinatex)) * pow(sin(radians(b.ordinatey - a.ordinatey) / 2), 2)
    )))) AS BIGINT) AS distance_m
  FROM published a JOIN published b ON a.code <> b.code
  WHERE abs(a.ordinatex) <= 90 AND abs(b.ordinatex) <= 90 AND abs(a.ordinatey) <= 180 AND abs(b.ordinatey) <= 180)
SELECT code, CAST(row_number() OVER (PARTITION BY code ORDER BY distance_m, neighbour) AS INTEGER) AS rank,
  neighbour, neighbour_name, distance_m
FROM pairs WHERE distance_m <= 10000
QUALIFY rank <= 5
