-- Python scripts per host and poll; the highest pid wins; runtime in seconds.
WITH cand AS (
    SELECT host, poll_ts, pid, create_time,
           regexp_replace(regexp_extract(list_filter(cmdline[2:], lambda a: lower(a) LIKE '%.py')[1], '([^/\\]*)$', 1), '\.[^.]*$', '') AS script
    FROM processes
    WHERE cmdline IS NOT NULL AND len(cmdline) > 0
      AND contains(lower(regexp_extract(cmdline[1], '([^/\\]*)$', 1)), 'python')
      AND NOT contains(lower(array_to_string(list_filter(cmdline, lambda x: x IS NOT NULL), ' ')), 'launcher')
      AND NOT contains(lower(array_to_string(list_filter(cmdline, lambda x: x IS NOT NULL), ' ')), 'debugpy')
      AND NOT contains(lower(array_to_string(list_filter(cmdline, lambda x: x IS NOT NULL), ' ')), 'pythonw.exe')
), detected AS (
    SELECT host, poll_ts, script, max(pid) AS pid, arg_max(create_time, pid) AS create_time
    FROM cand WHERE script IS NOT NULL GROUP BY 1, 2, 3
)
SELECT host, poll_ts, script, pid, create_time, date_diff('microsecond', create_time, poll_ts) / 1000000.0 AS runtime_seconds FROM detected
