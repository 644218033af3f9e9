-- Alternating aspect spans joined as 'name: value' pairs.
SELECT review_id, fetched_at,
  CASE WHEN len(aspect_spans) = 0 THEN ''
       ELSE array_to_string(list_transform(
              list_filter(range(1, len(aspect_spans) + 1), lambda i: i % 2 = 1),
              lambda i: coalesce(aspect_spans[i], '') || ': ' || coalesce(aspect_spans[i + 1], '')), ', ') END AS aspects
FROM review_feed
