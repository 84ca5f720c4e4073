-- Weekly share of finished runs that were aborted, per instrument.
WITH tidy AS (
WITH tax AS (
    SELECT lower(variant) AS k,
           arg_min(process_type, priority) AS process_type,
           arg_min(method_simplified, priority) AS method_simplified
    FROM method_taxonomy GROUP BY 1
), raw AS (
    SELECT *,
           lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS st,
           regexp_replace(regexp_replace(start_time, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS s_txt,
           regexp_replace(regexp_replace(end_time, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS e_txt
    FROM run_ledger
), parsed AS (
    SELECT instrument, filename, st AS status, sim_mode, method,
           coalesce(CASE WHEN regexp_full_match(s_txt, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(s_txt, '%Y-%m-%d %H:%M:%S') END,
                    CASE WHEN regexp_full_match(s_txt, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}') THEN try_strptime(s_txt, '%d/%m/%Y %H:%M') END) AS start_time,
           coalesce(CASE WHEN regexp_full_match(e_txt, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(e_txt, '%Y-%m-%d %H:%M:%S') END,
                    CASE WHEN regexp_full_match(e_txt, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}') THEN try_strptime(e_txt, '%d/%m/%Y %H:%M') END) AS end_time
    FROM raw
    WHERE st IS NOT NULL AND st <> '' AND st <> 'read error'
)
SELECT p.instrument, p.filename, p.start_time, p.end_time, p.status, p.sim_mode, p.method,
       round(date_diff('second', p.start_time, p.end_time) / 60.0, 2) AS run_duration_minutes,
       CAST(p.start_time AS DATE) AS run_date,
       coalesce(t.process_type, 'Unknown') AS process_type,
       coalesce(t.method_simplified, 'Unknown') AS method_simplified
FROM parsed p LEFT JOIN tax t ON t.k = lower(p.method)
)
SELECT instrument, CAST(date_trunc('week', start_time) AS DATE) AS week,
       count(*) FILTER (WHERE status = 'complete') AS complete,
       count(*) FILTER (WHERE status = 'aborted') AS aborted,
       CASE WHEN count(*) FILTER (WHERE status IN ('complete', 'aborted')) > 0
            THEN count(*) FILTER (WHERE status = 'aborted') / count(*) FILTER (WHERE status IN ('complete', 'aborted')) END AS abort_rate
FROM tidy WHERE start_time IS NOT NULL
GROUP BY 1, 2
