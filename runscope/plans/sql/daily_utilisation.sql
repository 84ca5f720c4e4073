-- Per instrument and day: summed capped run minutes and the share of a day.
WITH hourly AS (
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
), hours AS (
    SELECT c.instrument, c.s, c.e, g.h
    FROM clipped c
    CROSS JOIN LATERAL (
        SELECT unnest(generate_series(date_trunc('hour', c.s), date_trunc('hour', c.e - INTERVAL 1 SECOND), INTERVAL 1 HOUR)) AS h
    ) g
), used AS (
    SELECT instrument, h AS hour_start,
           sum(CAST(epoch(least(e, h + INTERVAL 1 HOUR)) - epoch(greatest(s, h)) AS BIGINT)) AS used_seconds
    FROM hours
    GROUP BY 1, 2
), grid AS (
    SELECT i.instrument, g.h AS hour_start
    FROM (SELECT DISTINCT instrument FROM clipped) i
    CROSS JOIN bounds b
    CROSS JOIN LATERAL (SELECT unnest(generate_series(b.ws, b.we - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h) g
)
SELECT g.instrument,
       CAST(g.hour_start AS DATE) AS date,
       CAST(hour(g.hour_start) AS BIGINT) AS hour,
       g.hour_start,
       least(60.0, coalesce(u.used_seconds, 0) / 60.0) AS run_minutes,
       CAST(60 AS BIGINT) AS available_minutes,
       least(60.0, coalesce(u.used_seconds, 0) / 60.0) / 60.0 AS utilisation
FROM grid g
LEFT JOIN used u ON u.instrument = g.instrument AND u.hour_start = g.hour_start
)
SELECT instrument, date, sum(run_minutes) AS run_minutes, sum(run_minutes) / 1440.0 AS utilisation
FROM hourly GROUP BY instrument, date
