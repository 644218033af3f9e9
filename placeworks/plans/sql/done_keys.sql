-- Distinct finished (stage, key) pairs.
SELECT DISTINCT stage, key FROM run_ledger WHERE key IS NOT NULL
