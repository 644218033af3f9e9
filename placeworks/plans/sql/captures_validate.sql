-- Each capture with its first problem (NULL when usable).
WITH c AS (
  SELECT capture_id, kind, status, body, json_valid(body) AS ok_json FROM page_captures),
s AS (
  SELECT *, CASE WHEN ok_json AND json_type(body, '$[3][6]') = 'VARCHAR' THEN json_extract_string(body, '$[3][6]') END AS st
  FROM c),
i AS (
  SELECT *, CASE WHEN starts_with(st, ')]}''') AND json_valid(substr(st, 5)) THEN substr(st, 5) END AS state FROM s),
p AS (
  SELECT capture_id, kind,
    CASE WHEN status <> 200 THEN 'http_status'
         WHEN body IS NULL OR body = '' THEN 'no_body'
         WHEN NOT ok_json THEN 'bad_json'
         WHEN kind = 'place' AND state IS NULL THEN 'bad_state'
         WHEN kind = 'place' AND coalesce(json_type(state, '$[6][78]'), '') <> 'VARCHAR' THEN 'no_place_id'
         WHEN kind = 'contact' AND json_type(body) <> 'OBJECT' THEN 'not_object' END AS problem
  FROM i)
SELECT capture_id, kind, problem IS NULL AS valid, problem FROM p
