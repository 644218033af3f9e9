-- Distinct feed links per request ranked by first position, cut to max_places.
WITH links AS (
  SELECT term_id, link, min(pos) AS pos FROM search_hits WHERE NOT sponsored GROUP BY term_id, link),
ranked AS (
  SELECT term_id, link, row_number() OVER (PARTITION BY term_id ORDER BY pos, link) AS rank FROM links)
SELECT r.term_id, CAST(r.rank AS INTEGER) AS rank, r.link
FROM ranked r LEFT JOIN search_terms t ON r.term_id = t.term_id
WHERE t.max_places IS NULL OR r.rank <= t.max_places
