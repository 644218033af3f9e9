-- Feed links flagged when the same request also showed them as sponsored cards.
SELECT f.term_id, f.link, s.link IS NOT NULL AS is_spending_on_ads
FROM (SELECT DISTINCT term_id, link FROM search_hits WHERE NOT sponsored) f
LEFT JOIN (SELECT DISTINCT term_id, link FROM search_hits WHERE sponsored) s
  ON f.term_id = s.term_id AND f.link = s.link
