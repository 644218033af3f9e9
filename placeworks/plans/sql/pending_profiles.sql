-- First row per valid code not named by a profile ledger row.
SELECT code, map_url, place_id FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY fetched_at) AS rn
  FROM place_profiles
  WHERE length(code) = 36
    AND code NOT IN (SELECT key FROM run_ledger WHERE stage = 'profile' AND key IS NOT NULL))
WHERE rn = 1
