-- Raw run rows with start and end parsed in either accepted format, duration and run date.
WITH raw AS (
    SELECT *,
           regexp_replace(regexp_replace(start_time, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS s_txt,
           regexp_replace(regexp_replace(end_time, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS e_txt
    FROM run_ledger
), parsed AS (
    SELECT instrument, filename, status, sim_mode, method,
           coalesce(CASE WHEN regexp_full_match(s_txt, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(s_txt, '%Y-%m-%d %H:%M:%S') END,
                    CASE WHEN regexp_full_match(s_txt, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}') THEN try_strptime(s_txt, '%d/%m/%Y %H:%M') END) AS start_time,
           coalesce(CASE WHEN regexp_full_match(e_txt, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(e_txt, '%Y-%m-%d %H:%M:%S') END,
                    CASE WHEN regexp_full_match(e_txt, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}') THEN try_strptime(e_txt, '%d/%m/%Y %H:%M') END) AS end_time
    FROM raw
)
SELECT instrument, filename, start_time, end_time, status, sim_mode, method,
       round(date_diff('second', start_time, end_time) / 60.0, 2) AS run_duration_minutes,
       CAST(start_time AS DATE) AS run_date
FROM parsed
