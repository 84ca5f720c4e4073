-- Per batch, the files both copied and archived: count and sorted names.
WITH eligible AS (
    SELECT DISTINCT batch_id, path, filename, modified_at, length, copied, archived FROM dropped_files
    WHERE lower(filename) LIKE '%.csv' OR lower(filename) LIKE '%.pdf'
)
SELECT batch_id, count(DISTINCT path) AS file_count, string_agg(filename, chr(10) ORDER BY filename) AS file_names
FROM eligible WHERE copied AND archived GROUP BY batch_id
