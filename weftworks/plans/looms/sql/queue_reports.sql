SELECT row_id, file_path, site, snapshot_date, machine, {day_first_time:queue_end_raw} AS queue_end,
       snapshot_date + INTERVAL 33 HOUR AS deadline,
       datediff('second', queue_end, deadline) AS free_seconds
FROM loom_queue JOIN planning_files USING (file_path)
WHERE regexp_full_match(machine, 'T(0[1-9]|[12]\d|3[0-5])')
