-- Trace log files below the share root, at least one folder deep, outside the archive, skip-listed names left out.
WITH parts AS (
    SELECT path, modified_at, length, string_split(substr(path, length('file:/srv/labshare/logs/') + 1), '/') AS p
    FROM log_files WHERE starts_with(path, 'file:/srv/labshare/logs/')
)
SELECT path, p[len(p) - 1] AS instrument, p[len(p)] AS filename, modified_at, length
FROM parts
WHERE len(p) >= 2 AND p[1] <> 'Archive' AND lower(p[len(p)]) LIKE '%.trc'
  AND NOT (lower(p[len(p)]) LIKE 'hxusbcomm%' OR lower(p[len(p)]) LIKE 'comtrace_simulator%'
           OR lower(p[len(p)]) LIKE 'hamilton backup utility%' OR lower(p[len(p)]) LIKE 'biomedinstrument%')
