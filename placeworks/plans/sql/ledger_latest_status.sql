-- Latest outcome per (stage, key) with the number of attempts.
SELECT stage, key, status, reason, run_id, written_at, attempts
FROM (
  SELECT *, count(*) OVER (PARTITION BY stage, key) AS attempts,
         row_number() OVER (PARTITION BY stage, key
                            ORDER BY written_at DESC, (status = 'success') DESC, run_id DESC, reason ASC NULLS FIRST) AS rn
  FROM run_ledger WHERE key IS NOT NULL)
WHERE rn = 1
