-- Every known script at every poll of its host from its first sighting, coloured.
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
),
known AS (
    SELECT host, script, min(poll_ts) AS first_seen, arg_min(create_time, poll_ts) AS first_start FROM detected GROUP BY 1, 2
), grid AS (
    SELECT p.host, p.poll_ts, k.script, k.first_start
    FROM (SELECT DISTINCT host, poll_ts FROM polls) p JOIN known k ON k.host = p.host AND p.poll_ts >= k.first_seen
), marked AS (
    SELECT g.*, d.pid, d.pid IS NOT NULL AS present FROM grid g
    LEFT JOIN detected d ON d.host = g.host AND d.poll_ts = g.poll_ts AND d.script = g.script
), beat AS (
    SELECT *,
           lag(present) OVER w AS prev_present, lag(poll_ts) OVER w AS prev_poll_ts, lag(pid) OVER w AS prev_pid
    FROM marked WINDOW w AS (PARTITION BY host, script ORDER BY poll_ts)
), heartbeat AS (
    SELECT *, CASE WHEN NOT present THEN 'red' WHEN prev_present = false THEN 'orange' ELSE 'green' END AS colour FROM beat
)
SELECT host, poll_ts, script, present, colour, first_start FROM heartbeat
