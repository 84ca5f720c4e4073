-- Pairs of runs of one instrument that overlap, and their summed overlap seconds.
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
), numbered AS (
    SELECT *, row_number() OVER () AS rid FROM valid
)
SELECT a.instrument, count(*) AS overlap_pairs, CAST(sum(epoch(least(a.e, b.e)) - epoch(greatest(a.s, b.s))) AS BIGINT) AS overlap_seconds
FROM numbered a JOIN numbered b ON a.instrument = b.instrument AND a.rid < b.rid
WHERE least(a.e, b.e) > greatest(a.s, b.s)
GROUP BY a.instrument
