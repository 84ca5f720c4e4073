-- Process type and simplified name of each distinct raw method; lowest priority wins.
WITH tax AS (
    SELECT lower(variant) AS k,
           arg_min(process_type, priority) AS process_type,
           arg_min(method_simplified, priority) AS method_simplified
    FROM method_taxonomy GROUP BY 1
), m AS (SELECT DISTINCT method FROM run_ledger)
SELECT m.method, coalesce(t.process_type, 'Unknown') AS process_type, coalesce(t.method_simplified, 'Unknown') AS method_simplified
FROM m LEFT JOIN tax t ON t.k = lower(m.method)
