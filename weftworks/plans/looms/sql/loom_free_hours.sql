SELECT file_path, machine, snapshot_date, queue_end, deadline, free_seconds / 3600 AS free_hours
FROM free_looms
