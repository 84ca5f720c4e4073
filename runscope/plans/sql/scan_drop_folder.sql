-- Drop-folder files with a CSV or PDF name in any case, one row per batch and path.
WITH eligible AS (
    SELECT DISTINCT batch_id, path, filename, modified_at, length, copied, archived FROM dropped_files
    WHERE lower(filename) LIKE '%.csv' OR lower(filename) LIKE '%.pdf'
)
SELECT batch_id, path, filename, modified_at, length FROM eligible
