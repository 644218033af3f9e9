-- Every ledger row once; an empty field can't be told from a missing one.
SELECT stage, status, nullif(key, '') AS key, nullif(reason, '') AS reason, run_id, written_at FROM run_ledger
