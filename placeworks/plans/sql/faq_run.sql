-- Long FAQ table: one Question row per tag and one Answer row per answer, likes ''.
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
