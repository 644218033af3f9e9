-- Gated places of pending search requests, one row per request and kept link.
WITH pending AS (
  SELECT * FROM search_terms
  WHERE query NOT IN (SELECT key FROM run_ledger WHERE stage = 'discovery' AND key IS NOT NULL)),
links AS (
  SELECT term_id, link, min(pos) AS pos FROM search_hits WHERE NOT sponsored GROUP BY term_id, link),
ranked AS (
  SELECT l.term_id, l.link, row_number() OVER (PARTITION BY l.term_id ORDER BY l.pos, l.link) AS rk, p.query,
         p.max_places
  FROM links l JOIN pending p ON l.term_id = p.term_id),
top AS (SELECT * FROM ranked WHERE max_places IS NULL OR rk <= max_places),
cap AS (
  SELECT * FROM (
    SELECT url, body, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) AS rn
    FROM page_captures WHERE kind = 'place' AND status = 200 AND json_valid(body))
  WHERE rn = 1),
st AS (
  SELECT url, CASE WHEN json_type(body, '$[3][6]') = 'VARCHAR' THEN json_extract_string(body, '$[3][6]') END AS s
  FROM cap),
p AS (
  SELECT url, CASE WHEN starts_with(s, ')]}''') AND json_valid(substr(s, 5)) THEN substr(s, 5) END AS state FROM st),
f AS (
  SELECT url,
    json_extract_string(state, '$[6][78]') AS place_id,
    json_extract_string(state, '$[6][11]') AS name,
    TRY_CAST(json_extract(state, '$[6][4][7]') AS DOUBLE) AS rating,
    coalesce(TRY_CAST(json_extract(state, '$[6][4][8]') AS BIGINT), 0) AS num,
    coalesce(json_extract_string(state, '$[6][39]'), json_extract_string(state, '$[6][37][0][0][17][0]')) AS address,
    TRY_CAST(json_extract(state, '$[6][13]') AS VARCHAR[]) AS cats
  FROM p),
ads AS (SELECT DISTINCT term_id, link FROM search_hits WHERE sponsored)
SELECT t.term_id, t.query, t.link AS map_url, f.place_id, f.name AS orignalname, f.rating, f.num,
       f.address AS fulladdress, f.cats[1] AS category, f.cats[1] AS subcate1, f.cats[2] AS subcate2,
       f.cats[3] AS subcate3, a.link IS NOT NULL AS is_spending_on_ads
FROM top t JOIN f ON f.url = t.link
LEFT JOIN ads a ON a.term_id = t.term_id AND a.link = t.link
WHERE f.num > 10 AND f.rating >= 3.8 AND f.name IS DISTINCT FROM '' AND f.address IS DISTINCT FROM ''
