-- Accepted overview copy of pending codes: latest non-NULL response, >100 parts, known category, 2 pros, 2 cons.
WITH pending AS (
  SELECT DISTINCT code FROM completions WHERE kind = 'overview'
    AND code NOT IN (SELECT key FROM run_ledger WHERE stage = 'overview' AND status = 'success' AND key IS NOT NULL)),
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
