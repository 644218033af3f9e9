-- Mean rating per place and aspect over the first capture of each review.
WITH first AS (
  SELECT code, aspect_spans AS s FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY fetched_at) AS rn FROM review_feed) WHERE rn = 1),
pairs AS (
  SELECT code, trim(s[2 * i - 1]) AS aspect, trim(s[2 * i]) AS v
  FROM (SELECT code, s, unnest(range(1, len(s) // 2 + 1)) AS i FROM first)),
rated AS (
  SELECT code, aspect, CAST(replace(v, ',', '.') AS DOUBLE) AS r FROM pairs
  WHERE aspect <> '' AND regexp_full_match(v, '\d+([.,]\d+)?'))
SELECT code, aspect, count(*) AS ratings, avg(r) AS avg_rating, count(*) FILTER (r < 3) AS low_ratings
FROM rated GROUP BY code, aspect
