-- Seven-column review layout of pending places: first 100 reviews, empty texts dropped after the cut.
WITH pending AS (
  SELECT * FROM review_feed
  WHERE code NOT IN (SELECT key FROM run_ledger WHERE stage = 'reviews' AND key IS NOT NULL)),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code, review_id ORDER BY fetched_at DESC) AS rn FROM pending)
  WHERE rn = 1),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY page_no, pos, review_id) AS k FROM latest)
SELECT code, review_text AS reviews, review_translated AS translated, user_name,
  coalesce(TRY_CAST(regexp_extract_all(replace(replace(reviewer_meta, ',', ''), '.', ''), '\d+')[1] AS INTEGER), 0)
    AS user_reviews,
  CASE WHEN len(aspect_spans) = 0 THEN ''
       ELSE array_to_string(list_transform(
              list_filter(range(1, len(aspect_spans) + 1), lambda i: i % 2 = 1),
              lambda i: coalesce(aspect_spans[i], '') || ': ' || coalesce(aspect_spans[i + 1], '')), ', ') END AS cat,
  coalesce(TRY_CAST(replace(nullif(regexp_extract(rating_label, '(\d+([.,]\d+)?)', 1), ''), ',', '.') AS DOUBLE), 0.0)
    AS rating
FROM firsts WHERE k <= 100 AND review_text IS NOT NULL AND review_text <> ''
