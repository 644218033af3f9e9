-- Featured reviews of captures passing the discovery gate, in the flat featured layout.
WITH gated AS (
WITH places AS (
WITH c AS (
  SELECT capture_id, url, body FROM page_captures
  WHERE kind = 'place' AND status = 200 AND json_valid(body)),
s AS (
  SELECT *, CASE WHEN json_type(body, '$[3][6]') = 'VARCHAR' THEN json_extract_string(body, '$[3][6]') END AS st
  FROM c),
i AS (
  SELECT capture_id, url, substr(st, 5) AS state FROM s
  WHERE starts_with(st, ')]}''') AND json_valid(substr(st, 5))),
f AS (
  SELECT capture_id, url,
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
SELECT capture_id, url AS link, place_id, name, rating, reviews, categories,
       CASE WHEN contains(w1, '&opi') THEN split_part(w1, '&opi', 1) ELSE w1 END AS website,
       address, reviews_link, ward, street, city, postal_code, state, country
FROM w
)
SELECT capture_id, place_id, name, rating, reviews, address FROM places
WHERE reviews > 10 AND rating >= 3.8 AND name IS DISTINCT FROM '' AND address IS DISTINCT FROM ''
),
c AS (
  SELECT capture_id, url, body FROM page_captures
  WHERE kind = 'place' AND status = 200 AND json_valid(body)
    AND capture_id IN (SELECT capture_id FROM gated)),
s AS (SELECT capture_id, url, substr(json_extract_string(body, '$[3][6]'), 5) AS state FROM c),
items AS (
  SELECT capture_id, url, unnest(range(0, CAST(json_array_length(state, '$[6][175][9][0][0]') AS BIGINT))) AS pos, state
  FROM s WHERE json_type(state, '$[6][175][9][0][0]') = 'ARRAY'),
r AS (
  SELECT capture_id, pos, url,
    json_extract(state, '$[6][175][9][0][0][' || pos || '][0]') AS rv
  FROM items)
SELECT capture_id, CAST(pos AS INTEGER) AS pos, url AS map_url, json_extract_string(rv, '$[0]') AS review_id,
  CAST(to_timestamp(floor(coalesce(TRY_CAST(json_extract(rv, '$[1][2]') AS BIGINT),
                                   TRY_CAST(json_extract(rv, '$[1][3]') AS BIGINT)) / 1000000)) AT TIME ZONE 'UTC' AS TIMESTAMP)
    AS published_at_date,
  replace(json_extract_string(rv, '$[2][15][0][0]'), chr(10), ' ') AS reviews_original,
  replace(json_extract_string(rv, '$[2][15][1][0]'), chr(10), ' ') AS reviews_translated,
  TRY_CAST(json_extract(rv, '$[2][0][0]') AS INTEGER) AS rating,
  'REVIEW' AS type
FROM r
WHERE json_extract_string(rv, '$[2][15][0][0]') IS DISTINCT FROM ''
