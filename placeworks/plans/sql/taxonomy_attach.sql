-- Each code with an accepted category and its category's taxonomy lists.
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
SELECT code, category, pros, cons
FROM p
WHERE len(string_split(content, ' ')) > 100 AND category IN (SELECT category FROM cats)
  AND len(pros) = 2 AND len(cons) = 2
),
lists AS (
WITH t AS (
  SELECT kind, regexp_replace(category, '^\s+|\s+$', '', 'g') AS category,
         regexp_replace(label, '^\s+|\s+$', '', 'g') AS label, seq
  FROM taxonomy),
c AS (SELECT label AS category, min(seq) AS s FROM t WHERE kind = 'category' GROUP BY label),
r AS (SELECT category, CAST(row_number() OVER (ORDER BY s, category) AS INTEGER) AS category_pos FROM c),
subs AS (SELECT category, list(label ORDER BY seq, label) AS l FROM t WHERE kind = 'sub_category' GROUP BY category),
crit AS (SELECT category, list(label ORDER BY seq, label) AS l FROM t WHERE kind = 'criterion' GROUP BY category)
SELECT r.category, r.category_pos, coalesce(subs.l, []::VARCHAR[]) AS sub_categories,
       coalesce(crit.l, []::VARCHAR[]) AS criteria
FROM r LEFT JOIN subs ON subs.category = r.category LEFT JOIN crit ON crit.category = r.category
)
SELECT a.code, a.category, l.sub_categories, l.criteria FROM accepted a JOIN lists l ON l.category = a.category
