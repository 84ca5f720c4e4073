-- Tidy ledger text under its declared types; blank or unreadable cells are NULL, all-blank rows skipped.
SELECT
    nullif(regexp_replace(instrument, '^\s+|\s+$', '', 'g'), '') AS instrument,
    nullif(regexp_replace(filename, '^\s+|\s+$', '', 'g'), '') AS filename,
    CASE WHEN regexp_full_match(regexp_replace(nullif(regexp_replace(start_time, '^\s+|\s+$', '', 'g'), ''), '\s+', ' ', 'g'), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(regexp_replace(nullif(regexp_replace(start_time, '^\s+|\s+$', '', 'g'), ''), '\s+', ' ', 'g'), '%Y-%m-%d %H:%M:%S') END AS start_time,
    CASE WHEN regexp_full_match(regexp_replace(nullif(regexp_replace(end_time, '^\s+|\s+$', '', 'g'), ''), '\s+', ' ', 'g'), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(regexp_replace(nullif(regexp_replace(end_time, '^\s+|\s+$', '', 'g'), ''), '\s+', ' ', 'g'), '%Y-%m-%d %H:%M:%S') END AS end_time,
    nullif(regexp_replace(status, '^\s+|\s+$', '', 'g'), '') AS status,
    nullif(regexp_replace(sim_mode, '^\s+|\s+$', '', 'g'), '') AS sim_mode,
    nullif(regexp_replace(method, '^\s+|\s+$', '', 'g'), '') AS method,
    CASE WHEN regexp_full_match(nullif(regexp_replace(run_duration_minutes, '^\s+|\s+$', '', 'g'), ''), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?') THEN CAST(nullif(regexp_replace(run_duration_minutes, '^\s+|\s+$', '', 'g'), '') AS DOUBLE) END AS run_duration_minutes,
    CASE WHEN regexp_full_match(nullif(regexp_replace(run_date, '^\s+|\s+$', '', 'g'), ''), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(nullif(regexp_replace(run_date, '^\s+|\s+$', '', 'g'), ''), '%Y-%m-%d') AS DATE) END AS run_date,
    nullif(regexp_replace(process_type, '^\s+|\s+$', '', 'g'), '') AS process_type,
    nullif(regexp_replace(method_simplified, '^\s+|\s+$', '', 'g'), '') AS method_simplified
FROM tidy_ledger
WHERE regexp_replace(concat_ws('', instrument, filename, start_time, end_time, status, sim_mode, method, run_duration_minutes, run_date, process_type, method_simplified), '^\s+|\s+$', '', 'g') <> ''
