-- Publication verdict of each valid code's latest profile, with the first failing reason.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC) AS rn
    FROM place_profiles WHERE length(code) = 36)
  WHERE rn = 1),
n AS (
  SELECT code, orignalname, fulladdress,
    TRY_CAST(string_split(rating, ' ')[1] AS DOUBLE) AS r,
    CASE WHEN regexp_matches(replace(string_split(num_reviews, ' ')[1], ',', ''), '^\s*[+-]?\d+\s*$')
         THEN TRY_CAST(replace(string_split(num_reviews, ' ')[1], ',', '') AS BIGINT) END AS nr,
    coalesce(CASE WHEN regexp_matches(replace(string_split(num_image, ' ')[1], ',', ''), '^\s*[+-]?\d+\s*$')
                  THEN TRY_CAST(replace(string_split(num_image, ' ')[1], ',', '') AS INTEGER) END, 0) AS ni,
    CASE WHEN closed_label IS NOT NULL THEN 'Closed' ELSE replace(hours, '. Hide open hours for the week', '') END AS h,
    CASE WHEN regexp_matches(embed, 'src="[^"]*"') THEN regexp_extract(embed, 'src="([^"]*)"', 1) END AS e
  FROM latest),
g AS (
  SELECT code, CASE WHEN e IS NULL THEN 'no_embed' WHEN orignalname IS NULL THEN 'no_name'
                    WHEN fulladdress IS NULL THEN 'no_address' WHEN r IS NULL THEN 'no_rating'
                    WHEN nr IS NULL THEN 'no_review_count' WHEN ni <= 5 THEN 'few_images'
                    WHEN h = 'Closed' THEN 'closed' END AS reason
  FROM n)
SELECT code, reason IS NULL AS passed, reason FROM g
