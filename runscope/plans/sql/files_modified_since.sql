-- Log files changed in the 30 days before 2025-07-01 (a first run without a last success date).
SELECT path, modified_at, length FROM log_files WHERE modified_at >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 30 DAY
