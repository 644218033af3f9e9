-- Criteria score maps of photo completions: name/number pairs, the last readable score wins.
WITH parsed AS (
SELECT code, created_at,
  replace(regexp_replace(replace(regexp_replace(split_part(response, 'Brand Sub-Category:', 1), '^\s+|\s+$', '', 'g'),
          'Photo Page Content:', ''), '^\s+|\s+$', '', 'g'), chr(10), ' ') AS content,
  list_transform(string_split(regexp_replace(split_part(substr(response, strpos(response, 'Brand Sub-Category:') + 19),
          'Brand Criteria Score:', 1), '^\s+|\s+$', '', 'g'), '###'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))
    AS labels,
  regexp_replace(substr(response, strpos(response, 'Brand Criteria Score:') + 21), '^\s+|\s+$', '', 'g') AS score_text
FROM (SELECT DISTINCT ON (code, created_at, kind) * FROM completions)
WHERE kind = 'photo' AND response IS NOT NULL AND contains(response, 'Brand Sub-Category:')
  AND contains(response, 'Brand Criteria Score:')
),
t AS (SELECT code, created_at, string_split(score_text, '###') AS toks FROM parsed),
pairs AS (
  SELECT code, created_at, list_filter(list_transform(range(1, len(toks), 2),
           lambda i: {'i': i, 'k': regexp_replace(toks[i], '^\s+|\s+$', '', 'g'),
                      'v': TRY_CAST(regexp_replace(toks[i + 1], '^\s+|\s+$', '', 'g') AS DOUBLE)}),
           lambda p: p.v IS NOT NULL) AS ps
  FROM t)
SELECT code, created_at,
  coalesce(map_from_entries(list_transform(
    list_filter(ps, lambda p: NOT list_bool_or(list_transform(ps, lambda q: q.k = p.k AND q.i > p.i))),
    lambda p: {'key': p.k, 'value': p.v})), MAP {}::MAP(VARCHAR, DOUBLE)) AS sub_score
FROM pairs
