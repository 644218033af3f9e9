-- Order links of publishable places with tracking cut and the provider's domain name.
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
    CASE WHEN regexp_matches(embed, 'src="[^"]*"') THEN regexp_extract(embed, 'src="([^"]*)"', 1) END AS e
  FROM latest),
gated AS (
  SELECT * FROM n WHERE e IS NOT NULL AND orignalname IS NOT NULL AND fulladdress IS NOT NULL AND r IS NOT NULL
    AND nr IS NOT NULL AND ni > 5 AND h IS DISTINCT FROM 'Closed'),
links AS (SELECT code, unnest(order_links) AS l, generate_subscripts(order_links, 1) AS pos FROM gated),
hosts AS (
  SELECT *, CASE WHEN strpos(l, '//') > 0 THEN split_part(substr(l, strpos(l, '//') + 2), '/', 1) END AS host FROM links)
SELECT code, CAST(pos AS INTEGER) AS pos,
  CASE WHEN contains(l, '?utm') THEN split_part(l, '?utm', 1) ELSE l END AS link,
  CASE WHEN host IS NULL THEN NULL WHEN NOT contains(host, '.') THEN host
       ELSE array_to_string(string_split(host, '.')[-2:], '.') END AS name,
  'Restaurant' AS type
FROM hosts
