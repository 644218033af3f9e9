-- Contact replies as data or a known error kind, with emails, phones and social links.
WITH c AS (
  SELECT capture_id, ref, url, status, body,
         json_valid(body) AND json_type(body) = 'OBJECT' AS is_object,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.message') END AS msg
  FROM page_captures WHERE kind = 'contact'),
s AS (
  SELECT *, CASE WHEN status = 200 AND is_object THEN 'ok'
                 WHEN contains(msg, 'exceeded the MONTHLY quota') THEN 'credits_exhausted'
                 WHEN contains(msg, 'exceeded the rate limit per second for your plan') OR contains(msg, 'many requests')
                   THEN 'rate_limited'
                 WHEN contains(msg, 'You are not subscribed to this API.') THEN 'not_subscribed'
                 ELSE 'unknown_error' END AS contact_status
  FROM c)
SELECT capture_id, ref AS place_id, url AS website, contact_status,
  CASE WHEN contact_status = 'ok' THEN coalesce(TRY_CAST(json_extract(body, '$.emails') AS VARCHAR[]), []::VARCHAR[])
       ELSE []::VARCHAR[] END AS emails,
  CASE WHEN contact_status = 'ok' THEN coalesce(TRY_CAST(json_extract(body, '$.phones') AS VARCHAR[]), []::VARCHAR[])
       ELSE []::VARCHAR[] END AS phones,
  CASE WHEN contact_status = 'ok' THEN json_extract_string(body, '$.linkedin') END AS linkedin,
  CASE WHEN contact_status = 'ok' THEN json_extract_string(body, '$.twitter') END AS twitter,
  CASE WHEN contact_status = 'ok' THEN json_extract_string(body, '$.facebook') END AS facebook,
  CASE WHEN contact_status = 'ok' THEN json_extract_string(body, '$.youtube') END AS youtube,
  CASE WHEN contact_status = 'ok' THEN json_extract_string(body, '$.instagram') END AS instagram,
  CASE WHEN contact_status = 'ok' THEN json_extract_string(body, '$.tiktok') END AS tiktok,
  CASE WHEN contact_status = 'ok' THEN json_extract_string(body, '$.github') END AS github,
  CASE WHEN contact_status = 'ok' THEN json_extract_string(body, '$.snapchat') END AS snapchat,
  CASE WHEN contact_status = 'ok' THEN json_extract_string(body, '$.pinterest') END AS pinterest
FROM s
