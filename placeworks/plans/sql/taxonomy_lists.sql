-- Per trimmed category: rank by seq, ordered sub-categories and criteria.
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
