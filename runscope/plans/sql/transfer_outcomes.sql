-- Per hand-off batch: eligible files and their copy and archive outcomes (a missing outcome is not done).
WITH eligible AS (
    SELECT DISTINCT batch_id, path, filename, modified_at, length, copied, archived FROM dropped_files
    WHERE lower(filename) LIKE '%.csv' OR lower(filename) LIKE '%.pdf'
)
SELECT batch_id,
       count(*) AS files,
       count(*) FILTER (WHERE copied IS TRUE) AS copied,
       count(*) FILTER (WHERE copied IS TRUE AND archived IS TRUE) AS moved,
       count(*) FILTER (WHERE copied IS NOT TRUE) AS copy_failed,
       count(*) FILTER (WHERE copied IS TRUE AND archived IS NOT TRUE) AS archive_failed
FROM eligible
GROUP BY batch_id
