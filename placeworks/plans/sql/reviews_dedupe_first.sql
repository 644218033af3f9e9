-- First capture of every review.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY fetched_at) AS rn FROM review_feed)
WHERE rn = 1
