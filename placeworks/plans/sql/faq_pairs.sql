-- One row per answer block with its thread's question.
SELECT a.code, a.thread_id, a.pos, q.question, a.text AS answer
FROM (SELECT DISTINCT ON (thread_id, pos) * FROM faq_blocks) a
LEFT JOIN (SELECT thread_id, min(text) AS question FROM (SELECT DISTINCT ON (thread_id, pos) * FROM faq_blocks) WHERE pos = 0 GROUP BY thread_id) q
  ON a.thread_id = q.thread_id
WHERE a.pos > 0
