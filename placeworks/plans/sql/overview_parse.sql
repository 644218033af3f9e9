-- Content, category, pros and cons of overview completions holding all three markers.
WITH r AS (
  SELECT code, created_at, response FROM (SELECT DISTINCT ON (code, created_at, kind) * FROM completions)
  WHERE kind = 'overview' AND response IS NOT NULL AND contains(response, 'Brand Category:')
    AND contains(response, 'Brand Advantage:') AND contains(response, 'Brand Disadvantage:')),
p AS (
  SELECT code, created_at,
    regexp_replace(split_part(response, 'Brand Category:', 1), '^\s+|\s+$', '', 'g') AS before,
    substr(response, strpos(response, 'Brand Category:') + 15) AS after_cat,
    split_part(substr(response, strpos(response, 'Brand Advantage:') + 16), 'Brand Disadvantage:', 1) AS pros_text,
    substr(response, strpos(response, 'Brand Disadvantage:') + 19) AS cons_text
  FROM r)
SELECT code, created_at,
  replace(regexp_replace(replace(before, 'Overview Page Content:', ''), '^\s+|\s+$', '', 'g'), chr(10), ' ') AS content,
  regexp_replace(regexp_extract(after_cat, '^\s*([^\n]*)', 1), '^\s+|\s+$', '', 'g') AS category,
  list_filter(list_transform(string_split(pros_text, '####'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
              lambda x: x <> '') AS pros,
  list_filter(list_transform(string_split(cons_text, '####'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
              lambda x: x <> '') AS cons
FROM p
