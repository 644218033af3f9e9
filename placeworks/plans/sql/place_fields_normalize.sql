-- Typed profile fields from scraped text.
WITH p AS (
  SELECT *, regexp_replace(phone, '[\x{E000}-\x{F8FF}\n]', '', 'g') AS ph,
         string_split(regexp_replace(phone, '[\x{E000}-\x{F8FF}\n]', '', 'g'), ' ') AS toks,
         replace(string_split(num_reviews, ' ')[1], ',', '') AS nr,
         replace(string_split(num_image, ' ')[1], ',', '') AS ni
  FROM place_profiles)
SELECT code, fetched_at,
  regexp_replace(fulladdress, '[\x{E000}-\x{F8FF}\n]', '', 'g') AS fulladdress,
  replace(toks[1], '+', '') AS phone_code,
  regexp_replace(replace(array_to_string(toks[2:], ''), '-', ''), '^\s+|\s+$', '', 'g') AS phone,
  TRY_CAST(string_split(rating, ' ')[1] AS DOUBLE) AS rating,
  CASE WHEN regexp_matches(nr, '^\s*[+-]?\d+\s*$') THEN TRY_CAST(nr AS BIGINT) END AS num_reviews,
  coalesce(CASE WHEN regexp_matches(ni, '^\s*[+-]?\d+\s*$') THEN TRY_CAST(ni AS INTEGER) END, 0) AS num_image,
  CASE WHEN closed_label IS NOT NULL THEN 'Closed' ELSE replace(hours, '. Hide open hours for the week', '') END AS hour,
  CASE WHEN regexp_matches(embed, 'src="[^"]*"') THEN regexp_extract(embed, 'src="([^"]*)"', 1) END AS embed_url
FROM p
