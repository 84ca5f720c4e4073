-- Uncapped minutes per process type and day inside the 40-day window.
WITH typed_all AS (
    SELECT nullif(regexp_replace(instrument, '^\s+|\s+$', '', 'g'), '') AS instrument,
           nullif(regexp_replace(process_type, '^\s+|\s+$', '', 'g'), '') AS process_type,
           regexp_replace(nullif(regexp_replace(start_time, '^\s+|\s+$', '', 'g'), ''), '\s+', ' ', 'g') AS s_txt,
           regexp_replace(nullif(regexp_replace(end_time, '^\s+|\s+$', '', 'g'), ''), '\s+', ' ', 'g') AS e_txt
    FROM tidy_ledger
    WHERE regexp_replace(concat_ws('', instrument, filename, start_time, end_time, status, sim_mode, method,
                                   run_duration_minutes, run_date, process_type, method_simplified), '^\s+|\s+$', '', 'g') <> ''
), typed AS (
    SELECT instrument, coalesce(process_type, 'Unknown') AS process_type,
           CASE WHEN regexp_full_match(s_txt, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(s_txt, '%Y-%m-%d %H:%M:%S') END AS s,
           CASE WHEN regexp_full_match(e_txt, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(e_txt, '%Y-%m-%d %H:%M:%S') END AS e
    FROM typed_all
), valid AS (
    SELECT * FROM typed WHERE instrument IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL AND e > s
), bounds AS (
    SELECT CAST(CAST(max(e) AS DATE) - 39 AS TIMESTAMP) AS ws, CAST(CAST(max(e) AS DATE) + 1 AS TIMESTAMP) AS we FROM valid
), clipped AS (
    SELECT v.instrument, v.process_type, greatest(v.s, b.ws) AS s, least(v.e, b.we) AS e
    FROM valid v CROSS JOIN bounds b WHERE v.e > b.ws AND v.s < b.we
), hours AS (
    SELECT c.instrument, c.process_type, c.s, c.e, g.h
    FROM clipped c
    CROSS JOIN LATERAL (
        SELECT unnest(generate_series(date_trunc('hour', c.s), date_trunc('hour', c.e - INTERVAL 1 SECOND), INTERVAL 1 HOUR)) AS h
    ) g
)
SELECT process_type, CAST(h AS DATE) AS date,
       sum(epoch(least(e, h + INTERVAL 1 HOUR)) - epoch(greatest(s, h))) / 60.0 AS run_minutes,
       count(DISTINCT instrument) AS instruments
FROM hours GROUP BY 1, 2
