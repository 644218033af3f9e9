-- FAQ texts: translated part kept, quotes, commas and control breaks deleted, a bare 'And' emptied.
WITH b AS (SELECT code, thread_id, pos, coalesce(text, '') AS t FROM (SELECT DISTINCT ON (thread_id, pos) * FROM faq_blocks)),
c AS (
  SELECT code, thread_id, pos,
         CASE WHEN contains(t, '(Translated) ') THEN replace(split_part(t, '(Original)', 1), '(Translated) ', '')
              ELSE t END AS t
  FROM b),
d AS (SELECT code, thread_id, pos, regexp_replace(t, '[",\r\t\n]', '', 'g') AS t FROM c)
SELECT code, thread_id, pos, CASE WHEN t = 'And' THEN '' ELSE t END AS text FROM d
