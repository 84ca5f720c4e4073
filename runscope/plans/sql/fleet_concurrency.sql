-- Per date, how many instruments were busy at all and at most at once, since when and for how long.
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
    SELECT DISTINCT instrument, s, e FROM typed
    WHERE instrument IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL AND e > s
), days AS (
    SELECT v.*, CAST(d.day AS TIMESTAMP) AS day FROM valid v
    CROSS JOIN LATERAL (
        SELECT unnest(generate_series(CAST(v.s AS DATE), CAST(v.e - INTERVAL 1 SECOND AS DATE), INTERVAL 1 DAY)) AS day
    ) d
), pieces AS (
    SELECT instrument, day, greatest(s, day) AS s, least(e, day + INTERVAL 1 DAY) AS e FROM days
), moments AS (
    SELECT day, s AS t FROM pieces UNION SELECT day, e FROM pieces
), steps AS (
    SELECT day, t, lead(t) OVER (PARTITION BY day ORDER BY t) AS next_t FROM moments
), levels AS (
    SELECT m.day, m.t, m.next_t, count(DISTINCT p.instrument) AS busy
    FROM steps m JOIN pieces p ON p.day = m.day AND p.s <= m.t AND p.e > m.t
    GROUP BY ALL
), peaks AS (
    SELECT day, max(busy) AS peak FROM levels GROUP BY 1
), used AS (
    SELECT day, count(DISTINCT instrument) AS busy_instruments FROM pieces GROUP BY 1
)
SELECT CAST(l.day AS DATE) AS date, any_value(u.busy_instruments) AS busy_instruments, any_value(p.peak) AS peak_instruments,
       min(l.t) AS peak_at, CAST(sum(epoch(l.next_t) - epoch(l.t)) AS BIGINT) AS peak_seconds
FROM levels l JOIN peaks p ON p.day = l.day AND l.busy = p.peak JOIN used u ON u.day = l.day
GROUP BY 1
