-- Posted status cards naming an instrument whose newest update is later than the post.
WITH updates AS (
WITH rec AS (
    SELECT path, modified_at, (regexp_split_to_array(content, '\r?\n'))[2] AS r FROM status_files
), split AS (
    SELECT path, modified_at,
           CASE WHEN r IS NOT NULL AND r <> '' THEN regexp_extract_all(',' || r, ',("(?:[^"]|"")*"|[^,]*)', 1) ELSE [] END AS fs
    FROM rec
)
SELECT path,
       coalesce(CASE WHEN regexp_full_match(fs[1], '(?s)".*"') THEN replace(substr(fs[1], 2, length(fs[1]) - 2), '""', '"') ELSE fs[1] END, 'Unknown') AS "instrument",
       coalesce(CASE WHEN regexp_full_match(fs[2], '(?s)".*"') THEN replace(substr(fs[2], 2, length(fs[2]) - 2), '""', '"') ELSE fs[2] END, 'Unknown') AS "state",
       coalesce(CASE WHEN regexp_full_match(fs[3], '(?s)".*"') THEN replace(substr(fs[3], 2, length(fs[3]) - 2), '""', '"') ELSE fs[3] END, 'Unknown') AS "method",
       coalesce(CASE WHEN regexp_full_match(fs[4], '(?s)".*"') THEN replace(substr(fs[4], 2, length(fs[4]) - 2), '""', '"') ELSE fs[4] END, 'Unknown') AS "method_start_time",
       coalesce(CASE WHEN regexp_full_match(fs[5], '(?s)".*"') THEN replace(substr(fs[5], 2, length(fs[5]) - 2), '""', '"') ELSE fs[5] END, 'Unknown') AS "user",
       modified_at AS updated_at
FROM split
),
latest AS (
    SELECT path, instrument, state, method, method_start_time, "user", updated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY instrument ORDER BY updated_at DESC, path DESC) AS rn FROM updates
    ) WHERE rn = 1
),
enriched AS (
    SELECT l.*, coalesce(i.name, 'Unknown') AS name, coalesce(i.icon, ':idontknow:') AS icon,
           strftime(l.updated_at, '%H:%M') || ', ' || CAST(day(l.updated_at) AS VARCHAR) ||
           CASE WHEN day(l.updated_at) BETWEEN 11 AND 13 THEN 'th'
                WHEN day(l.updated_at) % 10 = 1 THEN 'st'
                WHEN day(l.updated_at) % 10 = 2 THEN 'nd'
                WHEN day(l.updated_at) % 10 = 3 THEN 'rd' ELSE 'th' END ||
           ' ' || strftime(l.updated_at, '%b') AS time_label
    FROM latest l LEFT JOIN instruments i ON i.serial = l.instrument
),
cards AS (
    SELECT message_id, channel, posted_at,
           CASE WHEN json_valid(payload) AND json_type(payload, '$.blocks') = 'ARRAY'
                THEN list_filter(CAST(json_extract(payload, '$.blocks') AS JSON[]),
                                 lambda b: coalesce(json_array_length(json_extract(b, '$.fields')), 0) > 0) END AS bl
    FROM chat_messages
), named AS (
    SELECT message_id, channel, posted_at, json_extract_string(bl[1], '$.fields[0].text') AS txt FROM cards
), named2 AS (
    SELECT message_id, channel, posted_at,
           CASE WHEN regexp_matches(txt, '(?s)_.*_') THEN regexp_extract(txt, '(?s)^[^_]*_(.*)_', 1) END AS instrument_name
    FROM named
)
SELECT n.message_id, n.channel, n.posted_at, n.instrument_name FROM named2 n
WHERE EXISTS (SELECT 1 FROM enriched e WHERE e.name <> 'Unknown' AND e.name = n.instrument_name AND e.updated_at > n.posted_at)
