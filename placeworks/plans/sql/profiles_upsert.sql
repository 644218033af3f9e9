-- Final state of the current-profile table: the latest row of every valid code.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC) AS rn
  FROM place_profiles WHERE length(code) = 36)
WHERE rn = 1
