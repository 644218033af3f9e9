-- One contact lookup per place whose latest capture has a website.
WITH places AS (
WITH c AS (
  SELECT capture_id, url, fetched_at, body FROM page_captures
  WHERE kind = 'place' AND status = 200 AND json_valid(body)),
s AS (
  SELECT *, CASE WHEN json_type(body, '$[3][6]') = 'VARCHAR' THEN json_extract_string(body, '$[3][6]') END AS st
  FROM c),
i AS (
  SELECT capture_id, url, fetched_at, substr(st, 5) AS state FROM s
  WHERE starts_with(st, ')]}''') AND json_valid(substr(st, 5))),
f AS (
  SELECT capture_id, url, fetched_at, TRY_CAST(json_extract(state, '$[6][4][8]') AS BIGINT) AS reviews_raw,
    json_extract_string(state, '$[6][78]') AS place_id,
    json_extract_string(state, '$[6][11]') AS name,
    TRY_CAST(json_extract(state, '$[6][4][7]') AS DOUBLE) AS rating,
    coalesce(TRY_CAST(json_extract(state, '$[6][4][8]') AS BIGINT), 0) AS reviews,
    TRY_CAST(json_extract(state, '$[6][13]') AS VARCHAR[]) AS categories,
    json_extract_string(state, '$[6][7][0]') AS w,
    coalesce(json_extract_string(state, '$[6][39]'), json_extract_string(state, '$[6][37][0][0][17][0]')) AS address,
    json_extract_string(state, '$[6][4][3][0]') AS reviews_link,
    json_extract_string(state, '$[6][183][1][0]') AS ward,
    json_extract_string(state, '$[6][183][1][1]') AS street,
    json_extract_string(state, '$[6][183][1][3]') AS city,
    json_extract_string(state, '$[6][183][1][4]') AS postal_code,
    json_extract_string(state, '$[6][183][1][5]') AS state,
    json_extract_string(state, '$[6][183][1][6]') AS country
  FROM i),
w AS (SELECT *, CASE WHEN starts_with(w, '/url?q=') THEN substr(w, 8) ELSE w END AS w1 FROM f)
SELECT capture_id, url AS link, fetched_at, reviews_raw, place_id, name, rating, reviews, categories,
       CASE WHEN contains(w1, '&opi') THEN split_part(w1, '&opi', 1) ELSE w1 END AS website,
       address, reviews_link, ward, street, city, postal_code, state, country
FROM w
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, capture_id DESC) AS rn
    FROM places WHERE place_id IS NOT NULL)
  WHERE rn = 1)
SELECT place_id, website FROM latest WHERE website IS NOT NULL AND website <> ''
