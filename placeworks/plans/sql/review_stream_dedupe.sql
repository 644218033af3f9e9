-- Final state of the review dedupe: the earliest capture of every review.
SELECT review_id, code, page_no, pos, review_text, relative_date, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY fetched_at) AS rn FROM review_feed)
WHERE rn = 1
