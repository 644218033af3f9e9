-- Ledger rows an incremental run appends: one per new source code of each stage, success when the stage gives it output.
WITH feat AS (
WITH src AS (
  SELECT * FROM about_items WHERE length(code) = 36
),
latest AS (
  SELECT DISTINCT s.code, s.section, s.pos, s.item FROM src s
  JOIN (SELECT code, max(fetched_at) AS m FROM src GROUP BY code) x ON s.code = x.code AND s.fetched_at = x.m)
SELECT code, coalesce(section, 'Amenities') AS main_feature,
       regexp_replace(item, '^\s+|\s+$', '', 'g') AS feature, pos
FROM latest WHERE item IS NOT NULL AND regexp_replace(item, '^\s+|\s+$', '', 'g') <> ''
),
faq AS (
WITH tagged AS (
WITH b AS (
  SELECT code, thread_id, pos, fetched_at, coalesce(text, '') AS t FROM (SELECT DISTINCT ON (thread_id, pos) * FROM faq_blocks) WHERE length(code) = 36),
c AS (
  SELECT code, thread_id, pos, fetched_at,
         regexp_replace(CASE WHEN contains(t, '(Translated) ')
                             THEN replace(split_part(t, '(Original)', 1), '(Translated) ', '') ELSE t END,
                        '[",\r\t\n]', '', 'g') AS t
  FROM b),
d AS (SELECT code, thread_id, pos, fetched_at, CASE WHEN t = 'And' THEN '' ELSE t END AS text FROM c),
q AS (SELECT thread_id, min(text) AS question FROM d WHERE pos = 0 GROUP BY thread_id),
tt AS (SELECT thread_id, min(fetched_at) AS t0 FROM d GROUP BY thread_id),
pairs AS (
  SELECT a.code, a.thread_id, a.pos, q.question, a.text AS answer, tt.t0 FROM d a
  LEFT JOIN q ON q.thread_id = a.thread_id JOIN tt ON tt.thread_id = a.thread_id WHERE a.pos > 0),
firsts AS (
  SELECT code, question, min((t0, thread_id)) AS f FROM pairs GROUP BY code, question),
num AS (SELECT code, question, dense_rank() OVER (PARTITION BY code ORDER BY f) AS qn FROM firsts)
SELECT p.code, p.thread_id, p.pos, p.question, p.answer, 'Q' || n.qn AS question_tag,
       'Q' || n.qn || '.A' || row_number() OVER (PARTITION BY p.code, n.qn ORDER BY p.t0, p.thread_id, p.pos) AS answer_tag
FROM pairs p JOIN num n ON n.code = p.code AND n.question IS NOT DISTINCT FROM p.question
)
SELECT DISTINCT code, 'Question' AS type, question_tag AS section, '' AS likes, question AS content FROM tagged
UNION ALL
SELECT code, 'Answer' AS type, answer_tag AS section, '' AS likes, answer AS content FROM tagged
),
geo AS (
SELECT * FROM (
WITH g AS (
  SELECT *, comp_value IS NOT NULL AND regexp_replace(comp_value, '^\s+|\s+$', '', 'g') <> '' AS usable
  FROM geo_components),
p AS (
  SELECT code,
    arg_min(comp_value, pos) FILTER (WHERE comp_key = 'country' AND usable) AS v0,
    arg_min(comp_value, pos) FILTER (WHERE comp_key = 'administrative_area_level_1' AND usable) AS v1,
    arg_min(comp_value, pos) FILTER (WHERE comp_key = 'administrative_area_level_2' AND usable) AS v2,
    arg_min(comp_value, pos) FILTER (WHERE comp_key = 'administrative_area_level_3' AND usable) AS v3,
    arg_min(comp_value, pos) FILTER (WHERE comp_key = 'administrative_area_level_4' AND usable) AS v4,
    arg_min(comp_value, pos) FILTER (WHERE comp_key = 'sublocality_level_1' AND usable) AS vs,
    arg_min(location, pos) FILTER (WHERE location IS NOT NULL) AS loc
  FROM g GROUP BY code),
c AS (
  SELECT *, CASE WHEN strpos(loc, ':') > 0
                 THEN regexp_replace(substr(loc, strpos(loc, ':') + 1), '^\s+|\s+$', '', 'g') END AS coords
  FROM p)
SELECT code,
  TRY_CAST(regexp_replace(split_part(coords, ',', 1), '^\s+|\s+$', '', 'g') AS DOUBLE) AS latitude,
  TRY_CAST(CASE WHEN strpos(coords, ',') > 0 THEN regexp_replace(split_part(
      regexp_replace(substr(coords, strpos(coords, ',') + 1), '^\s+|\s+$', '', 'g'), '   ', 1), '^\s+|\s+$', '', 'g') END
    AS DOUBLE) AS longitude,
  coalesce(nullif(regexp_replace(split_part(regexp_replace(replace(replace(v0, chr(10), ' '), chr(9), '-'), '^\s+|\s+$', '', 'g'), '   ', 1), '^\s+|\s+$', '', 'g'), ''), 'N/A') AS lv0_or,
  coalesce(nullif(regexp_replace(split_part(regexp_replace(replace(replace(v1, chr(10), ' '), chr(9), '-'), '^\s+|\s+$', '', 'g'), '   ', 1), '^\s+|\s+$', '', 'g'), ''), 'N/A') AS lv1_or,
  coalesce(nullif(regexp_replace(split_part(regexp_replace(replace(replace(v2, chr(10), ' '), chr(9), '-'), '^\s+|\s+$', '', 'g'), '   ', 1), '^\s+|\s+$', '', 'g'), ''), 'N/A') AS lv2_or,
  coalesce(nullif(regexp_replace(split_part(regexp_replace(replace(replace(v3, chr(10), ' '), chr(9), '-'), '^\s+|\s+$', '', 'g'), '   ', 1), '^\s+|\s+$', '', 'g'), ''), 'N/A') AS lv3_or,
  coalesce(nullif(regexp_replace(split_part(regexp_replace(replace(replace(v4, chr(10), ' '), chr(9), '-'), '^\s+|\s+$', '', 'g'), '   ', 1), '^\s+|\s+$', '', 'g'), ''), 'N/A') AS lv4_or,
  coalesce(nullif(regexp_replace(split_part(regexp_replace(replace(replace(vs, chr(10), ' '), chr(9), '-'), '^\s+|\s+$', '', 'g'), '   ', 1), '^\s+|\s+$', '', 'g'), ''), 'N/A') AS sublocality,
  coalesce(nullif(replace(regexp_replace(string_split(regexp_replace(v1, '^\s+|\s+$', '', 'g'), chr(10))[2], '^\s+|\s+$', '', 'g'), chr(9), '-'), ''), 'N/A') AS lv1_short
FROM c
) AS locations
WHERE lv0_or <> 'N/A' OR lv1_or <> 'N/A' OR lv2_or <> 'N/A' OR lv3_or <> 'N/A' OR lv4_or <> 'N/A'
   OR sublocality <> 'N/A' OR lv1_short <> 'N/A'
),
src AS (
  SELECT DISTINCT 'features' AS stage, code FROM about_items WHERE length(code) = 36 UNION ALL
  SELECT DISTINCT 'faq', code FROM (SELECT DISTINCT ON (thread_id, pos) * FROM faq_blocks) WHERE length(code) = 36 UNION ALL
  SELECT DISTINCT 'geocode', code FROM geo_components WHERE length(code) = 36),
new AS (
  SELECT * FROM src s WHERE NOT EXISTS (
    SELECT 1 FROM run_ledger l WHERE l.stage = s.stage AND l.key = s.code)),
ok AS (
  SELECT DISTINCT 'features' AS stage, code FROM feat UNION ALL
  SELECT DISTINCT 'faq', code FROM faq UNION ALL
  SELECT DISTINCT 'geocode', code FROM geo)
SELECT n.stage, n.code AS key,
  CASE WHEN o.code IS NOT NULL THEN 'success' ELSE 'failed' END AS status,
  CASE WHEN o.code IS NOT NULL THEN NULL
       WHEN n.stage = 'features' THEN 'no features'
       WHEN n.stage = 'faq' THEN 'no answered question' ELSE 'no admin data' END AS reason
FROM new n LEFT JOIN ok o ON o.stage = n.stage AND o.code = n.code
