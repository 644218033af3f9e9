-- Star rating and reviewer review/photo counts from their display labels.
SELECT review_id, fetched_at,
  coalesce(TRY_CAST(replace(nullif(regexp_extract(rating_label, '(\d+([.,]\d+)?)', 1), ''), ',', '.') AS DOUBLE), 0.0) AS rating,
  TRY_CAST(regexp_extract_all(replace(replace(reviewer_meta, ',', ''), '.', ''), '\d+')[1] AS INTEGER) AS reviewer_reviews,
  TRY_CAST(regexp_extract_all(replace(replace(reviewer_meta, ',', ''), '.', ''), '\d+')[2] AS INTEGER) AS reviewer_photos
FROM review_feed
