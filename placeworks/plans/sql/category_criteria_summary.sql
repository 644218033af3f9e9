-- Accepted criteria scores per category and criterion: places scored, mean, extremes.
WITH photos AS (
WITH accepted AS (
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
eligible AS (
  SELECT code, category FROM accepted
),
latest AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.code ORDER BY created_at DESC) AS rn
    FROM completions c JOIN eligible e ON e.code = c.code WHERE kind = 'photo' AND response IS NOT NULL)
  WHERE rn = 1),
parsed AS (
  SELECT code, input_tokens, output_tokens,
    replace(regexp_replace(replace(regexp_replace(split_part(response, 'Brand Sub-Category:', 1), '^\s+|\s+$', '', 'g'),
            'Photo Page Content:', ''), '^\s+|\s+$', '', 'g'), chr(10), ' ') AS content,
    list_transform(string_split(regexp_replace(split_part(substr(response, strpos(response, 'Brand Sub-Category:') + 19),
            'Brand Criteria Score:', 1), '^\s+|\s+$', '', 'g'), '###'),
            lambda x: regexp_replace(replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), '*', ''), '^\s+|\s+$', '', 'g'))
      AS labels,
    string_split(regexp_replace(substr(response, strpos(response, 'Brand Criteria Score:') + 21), '^\s+|\s+$', '', 'g'),
                 '###') AS toks
  FROM latest
  WHERE contains(response, 'Brand Sub-Category:') AND contains(response, 'Brand Criteria Score:')),
subs AS (
  SELECT regexp_replace(category, '^\s+|\s+$', '', 'g') AS category,
         list(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS valid
  FROM taxonomy WHERE kind = 'sub_category' GROUP BY 1),
pairs AS (
  SELECT code, list_filter(list_transform(range(1, len(toks), 2),
           lambda i: {'i': i, 'k': regexp_replace(toks[i], '^\s+|\s+$', '', 'g'),
                      'v': TRY_CAST(regexp_replace(toks[i + 1], '^\s+|\s+$', '', 'g') AS DOUBLE)}),
           lambda p: p.v IS NOT NULL) AS ps
  FROM parsed),
scores AS (
  SELECT code, map_from_entries(list_transform(
           list_filter(ps, lambda p: NOT list_bool_or(list_transform(ps, lambda q: q.k = p.k AND q.i > p.i))),
           lambda p: {'key': p.k, 'value': p.v})) AS sub_score
  FROM pairs),
j AS (
  SELECT p.*, e.category, coalesce(s.valid, []::VARCHAR[]) AS valid, sc.sub_score
  FROM parsed p JOIN eligible e ON e.code = p.code LEFT JOIN subs s ON s.category = e.category
  JOIN scores sc ON sc.code = p.code)
SELECT code, category, content, 'PHOTO.S20.P1.C1' AS type, labels[1] AS subcate1,
  CASE WHEN list_contains(valid, labels[2]) THEN labels[2] END AS subcate2,
  CASE WHEN list_contains(valid, labels[2]) AND list_contains(valid, labels[3]) THEN labels[3] END AS subcate3,
  sub_score, input_tokens AS input_token, output_tokens AS output_token
FROM j
WHERE len(string_split(content, ' ')) > 100 AND list_contains(valid, labels[1])
),
scores AS (SELECT code, category, unnest(map_keys(sub_score)) AS criterion, unnest(map_values(sub_score)) AS score
           FROM photos)
SELECT category, criterion, count(DISTINCT code) AS places, avg(score) AS avg_score, min(score) AS min_score,
       max(score) AS max_score
FROM scores GROUP BY category, criterion
