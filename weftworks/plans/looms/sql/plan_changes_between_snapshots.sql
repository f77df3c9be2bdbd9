WITH pairs AS (
    SELECT lag(file_path) OVER (PARTITION BY site ORDER BY file_path) AS old_file,
           file_path AS new_file
    FROM planning_files QUALIFY old_file IS NOT NULL
), sums AS (
    SELECT old_file, new_file, machine, program,
           sum(hours) FILTER (file_path = old_file) AS old_hours,
           sum(hours) FILTER (file_path = new_file) AS new_hours
    FROM pairs JOIN loom_chosen_programs ON file_path IN (old_file, new_file) GROUP BY ALL
)
SELECT old_file, new_file, machine, program,
       CASE WHEN old_hours IS NULL THEN 'added' WHEN new_hours IS NULL THEN 'dropped'
            ELSE 'kept' END AS change,
       old_hours, new_hours
FROM sums
