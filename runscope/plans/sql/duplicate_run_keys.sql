-- Ledger keys used by more than one row: occurrences, distinct full rows, distinct instruments.
SELECT filename,
       count(*) AS rows,
       count(DISTINCT {'i': instrument, 'f': filename, 's': start_time, 'e': end_time, 'st': status, 'sm': sim_mode, 'm': method}) AS distinct_rows,
       count(DISTINCT instrument) AS instruments
FROM run_ledger
WHERE filename IS NOT NULL
GROUP BY filename
HAVING count(*) > 1
