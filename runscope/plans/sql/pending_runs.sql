-- Raw rows whose non-NULL filename is not yet a tidy ledger filename.
SELECT r.instrument, r.filename, r.start_time, r.end_time, r.status, r.sim_mode, r.method
FROM run_ledger r
WHERE r.filename IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tidy_ledger t WHERE t.filename = r.filename)
