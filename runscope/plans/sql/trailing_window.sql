-- Valid intervals clipped to the 40 calendar days ending on the day of the latest end.
WITH cells AS (
    SELECT nullif(regexp_replace(instrument, '^\s+|\s+$', '', 'g'), '') AS instrument,
           regexp_replace(nullif(regexp_replace(start_time, '^\s+|\s+$', '', 'g'), ''), '\s+', ' ', 'g') AS s_txt,
           regexp_replace(nullif(regexp_replace(end_time, '^\s+|\s+$', '', 'g'), ''), '\s+', ' ', 'g') AS e_txt
    FROM tidy_ledger
), typed AS (
    SELECT instrument,
           CASE WHEN regexp_full_match(s_txt, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                THEN try_strptime(s_txt, '%Y-%m-%d %H:%M:%S') END AS s,
           CASE WHEN regexp_full_match(e_txt, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                THEN try_strptime(e_txt, '%Y-%m-%d %H:%M:%S') END AS e
    FROM cells
), valid AS (
    SELECT instrument, s, e FROM typed
    WHERE instrument IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL AND e > s
), bounds AS (
    SELECT CAST(CAST(max(e) AS DATE) - 39 AS TIMESTAMP) AS ws,
           CAST(CAST(max(e) AS DATE) + 1 AS TIMESTAMP) AS we
    FROM valid
), clipped AS (
    SELECT v.instrument, greatest(v.s, b.ws) AS s, least(v.e, b.we) AS e
    FROM valid v CROSS JOIN bounds b
    WHERE v.e > b.ws AND v.s < b.we
)
SELECT instrument, s AS start_time, e AS end_time FROM clipped
