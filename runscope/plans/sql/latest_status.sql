-- Newest status update per instrument value; ties to the greatest path.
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
)
SELECT * FROM latest
