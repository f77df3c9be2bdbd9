SELECT site, machine, count(*) OVER loom AS report_count,
       report_count - count(queue_end) OVER loom AS unreadable_count,
       if(queue_end IS NULL, NULL, file_path) AS file_path, queue_end,
       free_seconds / 3600 AS hours_to_deadline
FROM queue_reports r WINDOW loom AS (PARTITION BY site, machine)
QUALIFY row_number() OVER (loom ORDER BY queue_end IS NULL, r.file_path DESC, row_id) = 1
