-- Roster instruments never seen, or last seen before 2025-07-01 minus 45 days.
WITH seen AS (
WITH c AS (
    SELECT nullif(regexp_replace(instrument, '^\s+|\s+$', '', 'g'), '') AS instrument,
           regexp_replace(regexp_replace(start_time, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS s_txt
    FROM tidy_ledger
), t AS (
    SELECT instrument,
           CASE WHEN regexp_full_match(s_txt, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(s_txt, '%Y-%m-%d %H:%M:%S') END AS s
    FROM c
)
SELECT instrument, max(s) AS last_seen FROM t WHERE instrument IS NOT NULL AND s IS NOT NULL GROUP BY instrument
), roster AS (
    SELECT name AS instrument FROM instruments
    UNION
    SELECT split_part(substr(path, length('file:/srv/labshare/logs/') + 1), '/', 1)
    FROM log_files
    WHERE starts_with(path, 'file:/srv/labshare/logs/')
      AND len(string_split(substr(path, length('file:/srv/labshare/logs/') + 1), '/')) >= 2
      AND split_part(substr(path, length('file:/srv/labshare/logs/') + 1), '/', 1) <> 'Archive'
)
SELECT r.instrument, s.last_seen,
       CAST(floor(date_diff('second', s.last_seen, TIMESTAMP '2025-07-01 00:00:00') / 86400.0) AS BIGINT) AS days_since,
       CASE WHEN s.last_seen IS NULL THEN 'Serial: ' || r.instrument || ' - no activity on record'
            ELSE 'Serial: ' || r.instrument || ' - last seen ' || strftime(s.last_seen, '%Y-%m-%d') END AS line
FROM roster r LEFT JOIN seen s ON s.instrument = r.instrument
WHERE s.last_seen IS NULL OR s.last_seen < TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 45 DAY
