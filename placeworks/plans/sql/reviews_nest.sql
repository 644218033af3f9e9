-- Every valid profiled code with its reviews (latest capture each) as an ordered array.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code, review_id ORDER BY fetched_at DESC) AS rn FROM review_feed)
  WHERE rn = 1),
nested AS (
  SELECT code, list({'review_id': review_id, 'rating_label': rating_label, 'review_text': review_text,
                     'relative_date': relative_date} ORDER BY page_no, pos, review_id) AS reviews
  FROM latest GROUP BY code)
SELECT c.code, coalesce(n.reviews, []) AS reviews
FROM (SELECT DISTINCT code FROM place_profiles WHERE length(code) = 36) c LEFT JOIN nested n ON n.code = c.code
