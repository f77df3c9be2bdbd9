SELECT file_path, machine, site, snapshot_date, free_seconds,
       coalesce(sum(hours::DECIMAL(24, 6)), 0) * 3600 AS allocated_seconds,
       count(row_id) AS program_count,
       coalesce(string_agg(program, '|' ORDER BY position), '') AS programs
FROM free_looms LEFT JOIN loom_chosen_programs USING (file_path, machine) GROUP BY ALL
