-- One review text per place in feed order, each review once at its latest capture.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code, review_id ORDER BY fetched_at DESC) AS rn FROM review_feed)
  WHERE rn = 1)
SELECT code, string_agg(review_text, ' ' ORDER BY page_no, pos, review_id) AS content
FROM latest WHERE review_text IS NOT NULL AND review_text <> ''
GROUP BY code
