-- Eligible files whose copy, or archive after copying, did not succeed.
WITH eligible AS (
    SELECT DISTINCT batch_id, path, filename, modified_at, length, copied, archived FROM dropped_files
    WHERE lower(filename) LIKE '%.csv' OR lower(filename) LIKE '%.pdf'
)
SELECT batch_id, path, filename, CASE WHEN copied IS NOT TRUE THEN 'copy' ELSE 'archive' END AS stage
FROM eligible WHERE copied IS NOT TRUE OR archived IS NOT TRUE
