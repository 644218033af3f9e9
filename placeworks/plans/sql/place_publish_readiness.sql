-- Publication stages each valid profiled code passed, and whether its page is ready.
WITH gate AS (
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC) AS rn
    FROM place_profiles WHERE length(code) = 36)
  WHERE rn = 1),
n AS (
  SELECT code, orignalname, fulladdress,
    TRY_CAST(string_split(rating, ' ')[1] AS DOUBLE) AS r,
    CASE WHEN regexp_matches(replace(string_split(num_reviews, ' ')[1], ',', ''), '^\s*[+-]?\d+\s*$')
         THEN TRY_CAST(replace(string_split(num_reviews, ' ')[1], ',', '') AS BIGINT) END AS nr,
    coalesce(CASE WHEN regexp_matches(replace(string_split(num_image, ' ')[1], ',', ''), '^\s*[+-]?\d+\s*$')
                  THEN TRY_CAST(replace(string_split(num_image, ' ')[1], ',', '') AS INTEGER) END, 0) AS ni,
    CASE WHEN closed_label IS NOT NULL THEN 'Closed' ELSE replace(hours, '. Hide open hours for the week', '') END AS h,
    CASE WHEN regexp_matches(embed, 'src="[^"]*"') THEN regexp_extract(embed, 'src="([^"]*)"', 1) END AS e
  FROM latest),
g AS (
  SELECT code, CASE WHEN e IS NULL THEN 'no_embed' WHEN orignalname IS NULL THEN 'no_name'
                    WHEN fulladdress IS NULL THEN 'no_address' WHEN r IS NULL THEN 'no_rating'
                    WHEN nr IS NULL THEN 'no_review_count' WHEN ni <= 5 THEN 'few_images'
                    WHEN h = 'Closed' THEN 'closed' END AS reason
  FROM n)
SELECT code, reason IS NULL AS passed, reason FROM g
),
gallery AS (
WITH latest AS (
  SELECT DISTINCT ON (t.code, t.tab, t.pos) t.* FROM photo_tiles t
  JOIN (SELECT code, max(fetched_at) AS m FROM photo_tiles GROUP BY code) x ON t.code = x.code AND t.fetched_at = x.m),
u AS (
  SELECT code, tab, pos, CASE WHEN strpos(style, 'url("') > 0 THEN substr(style, strpos(style, 'url("') + 5) END AS after
  FROM latest WHERE media = 'photo'),
v AS (SELECT *, CASE WHEN strpos(after, '")') > 0 THEN split_part(after, '")', 1) END AS url FROM u),
urls AS (
  SELECT code, tab, pos, CASE WHEN strpos(url, '=') > 0 THEN split_part(url, '=', 1) || '=s0' ELSE url END AS image
  FROM v WHERE contains(url, 'placecdn.test/p/')),
owner AS (SELECT DISTINCT code, image FROM urls WHERE tab = 'owner'),
general AS (
  SELECT u.* FROM urls u WHERE tab = 'all'
    AND NOT EXISTS (SELECT 1 FROM owner o WHERE o.code = u.code AND o.image = u.image)),
menu AS (
  SELECT u.* FROM urls u WHERE tab = 'menu'
    AND NOT EXISTS (SELECT 1 FROM owner o WHERE o.code = u.code AND o.image = u.image)
    AND NOT EXISTS (SELECT 1 FROM general g WHERE g.code = u.code AND g.image = u.image)),
gn AS (SELECT code, image, row_number() OVER (PARTITION BY code ORDER BY pos, image) AS n,
              count(*) OVER (PARTITION BY code) AS cnt FROM general),
mn AS (SELECT code, image, row_number() OVER (PARTITION BY code ORDER BY pos, image) AS n,
              count(*) OVER (PARTITION BY code) AS cnt FROM menu),
has_menu AS (SELECT DISTINCT code FROM latest WHERE tab = 'menu'),
kept AS (SELECT DISTINCT code FROM gn WHERE cnt > 6)
SELECT g.code, CASE WHEN n = 1 THEN 'MAIN' ELSE 'IMAGE' END AS type,
       CAST(CASE WHEN n = 1 THEN 1 ELSE n - 1 END AS INTEGER) AS pos, image,
       CASE WHEN g.code IN (SELECT code FROM has_menu) THEN 'x' ELSE '' END AS menu_check
FROM gn g WHERE cnt > 6 AND n <= 30
UNION ALL
SELECT m.code, 'MENU' AS type, CAST(n AS INTEGER) AS pos, image,
       CASE WHEN m.code IN (SELECT code FROM has_menu) THEN 'x' ELSE '' END AS menu_check
FROM mn m WHERE cnt >= 6 AND n <= 30 AND m.code IN (SELECT code FROM kept)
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
loc AS (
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
ov AS (
WITH pending AS (
  SELECT DISTINCT code FROM completions WHERE kind = 'overview'
),
latest AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.code ORDER BY created_at DESC) AS rn
    FROM completions c JOIN pending USING (code) WHERE kind = 'overview' AND response IS NOT NULL)
  WHERE rn = 1),
r AS (
  SELECT * FROM latest WHERE contains(response, 'Brand Category:') AND contains(response, 'Brand Advantage:')
    AND contains(response, 'Brand Disadvantage:')),
p AS (
  SELECT code, input_tokens, output_tokens,
    replace(regexp_replace(replace(regexp_replace(split_part(response, 'Brand Category:', 1), '^\s+|\s+$', '', 'g'),
            'Overview Page Content:', ''), '^\s+|\s+$', '', 'g'), chr(10), ' ') AS content,
    regexp_replace(regexp_extract(substr(response, strpos(response, 'Brand Category:') + 15), '^\s*([^\n]*)', 1),
                   '^\s+|\s+$', '', 'g') AS category,
    list_filter(list_transform(string_split(split_part(substr(response, strpos(response, 'Brand Advantage:') + 16),
                'Brand Disadvantage:', 1), '####'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                lambda x: x <> '') AS pros,
    list_filter(list_transform(string_split(substr(response, strpos(response, 'Brand Disadvantage:') + 19), '####'),
                lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS cons
  FROM r),
cats AS (SELECT DISTINCT regexp_replace(label, '^\s+|\s+$', '', 'g') AS category FROM taxonomy WHERE kind = 'category')
SELECT code, content, 'HOME.S1.P1.C1' AS type, category, input_tokens AS input_token, output_tokens AS output_token
FROM p
WHERE len(string_split(content, ' ')) > 100 AND category IN (SELECT category FROM cats)
  AND len(pros) = 2 AND len(cons) = 2
),
reviews_ok AS (
  SELECT code FROM review_feed GROUP BY code HAVING count(DISTINCT review_id) >= 10),
codes AS (SELECT DISTINCT code FROM place_profiles WHERE length(code) = 36),
f AS (
  SELECT c.code,
    c.code IN (SELECT code FROM gate WHERE passed) AS profile_ok,
    c.code IN (SELECT code FROM gallery) AS gallery_ok,
    c.code IN (SELECT code FROM reviews_ok) AS reviews_ok,
    c.code IN (SELECT code FROM faq) AS faq_ok,
    c.code IN (SELECT code FROM loc) AS location_ok,
    c.code IN (SELECT code FROM ov) AS overview_ok
  FROM codes c)
SELECT *, profile_ok AND gallery_ok AND location_ok AND overview_ok AS ready FROM f
