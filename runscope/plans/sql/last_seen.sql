-- Latest readable run start per stripped, non-empty instrument name.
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
