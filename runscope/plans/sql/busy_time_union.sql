-- Seconds per instrument and day covered by at least one run (overlaps counted once).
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
), ordered AS (
    SELECT instrument, s, e,
           max(e) OVER (PARTITION BY instrument ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM valid
), flagged AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END) OVER (PARTITION BY instrument ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS blk
    FROM ordered
), blocks AS (
    SELECT instrument, blk, min(s) AS s, max(e) AS e FROM flagged GROUP BY 1, 2
), pieces AS (
    SELECT b.instrument, d.day,
           greatest(b.s, CAST(d.day AS TIMESTAMP)) AS s, least(b.e, CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY) AS e
    FROM blocks b
    CROSS JOIN LATERAL (
        SELECT unnest(generate_series(CAST(b.s AS DATE), CAST(b.e - INTERVAL 1 SECOND AS DATE), INTERVAL 1 DAY)) AS day
    ) d
)
SELECT instrument, CAST(day AS DATE) AS date, CAST(sum(epoch(e) - epoch(s)) AS BIGINT) AS busy_seconds
FROM pieces WHERE e > s GROUP BY 1, 2
