-- Content, sub-category labels and raw score text of photo completions holding both markers.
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
