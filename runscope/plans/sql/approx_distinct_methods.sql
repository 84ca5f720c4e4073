-- Distinct trimmed, lower-cased methods per instrument (the exact count).
SELECT instrument, count(DISTINCT lower(regexp_replace(method, '^\s+|\s+$', '', 'g'))) AS distinct_methods
FROM run_ledger WHERE instrument IS NOT NULL AND method IS NOT NULL
GROUP BY instrument
