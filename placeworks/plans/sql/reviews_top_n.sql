-- First 100 reviews per place by feed order (relevance), each review once at its latest capture.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code, review_id ORDER BY fetched_at DESC) AS rn FROM review_feed)
  WHERE rn = 1),
ranked AS (
  SELECT code, review_id, row_number() OVER (PARTITION BY code ORDER BY page_no, pos, review_id) AS rank FROM latest)
SELECT code, CAST(rank AS INTEGER) AS rank, review_id FROM ranked WHERE rank <= 100
