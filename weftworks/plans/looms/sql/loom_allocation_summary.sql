SELECT file_path, machine, snapshot_date, {two_decimals:free_seconds / 3600} AS free_hours,
       {two_decimals:allocated_seconds / 3600} AS allocated_hours, program_count, programs,
       allocated_seconds >= free_seconds AS covered
FROM loom_loads
