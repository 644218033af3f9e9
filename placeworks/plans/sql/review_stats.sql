-- Mean (half to even), largest and smallest count of non-empty reviews per place.
WITH per_place AS (
  SELECT code, count(*) FILTER (WHERE review_text IS NOT NULL AND review_text <> '') AS n
  FROM review_feed GROUP BY code)
SELECT count(*) AS places, CAST(round_even(avg(n), 0) AS BIGINT) AS avg_reviews,
       CAST(max(n) AS BIGINT) AS max_reviews, CAST(min(n) AS BIGINT) AS min_reviews
FROM per_place
