-- Review rows of places with at least ten distinct reviews.
SELECT review_id, code, page_no, pos, fetched_at FROM review_feed
WHERE code IN (SELECT code FROM review_feed GROUP BY code HAVING count(DISTINCT review_id) >= 10)
