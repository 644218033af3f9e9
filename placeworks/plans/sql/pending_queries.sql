-- Search requests whose exact query text no discovery ledger row names.
SELECT term_id, query FROM search_terms
WHERE query NOT IN (SELECT key FROM run_ledger WHERE stage = 'discovery' AND key IS NOT NULL)
