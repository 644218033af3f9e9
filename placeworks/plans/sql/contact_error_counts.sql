-- Contact replies per class: data ('ok') or each known error kind.
WITH c AS (
  SELECT status, json_valid(body) AND json_type(body) = 'OBJECT' AS is_object,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.message') END AS msg
  FROM page_captures WHERE kind = 'contact')
SELECT CASE WHEN status = 200 AND is_object THEN 'ok'
            WHEN contains(msg, 'exceeded the MONTHLY quota') THEN 'credits_exhausted'
            WHEN contains(msg, 'exceeded the rate limit per second for your plan') OR contains(msg, 'many requests')
              THEN 'rate_limited'
            WHEN contains(msg, 'You are not subscribed to this API.') THEN 'not_subscribed'
            ELSE 'unknown_error' END AS contact_status,
       count(*) AS replies
FROM c GROUP BY 1
