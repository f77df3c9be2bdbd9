WITH flags AS (
    SELECT row_id, file_path, machine,
           NOT regexp_full_match(coalesce(machine, ''), 'T(0[1-9]|[12]\d|3[0-5])') AS off_roster,
           NOT off_roster AND is_queued IS NULL AS no_queue_row,
           program IS NULL AS no_name, coalesce({finite:hours}, -1) < 0 AS bad_hours,
           machine IS NOT NULL AND program IS NOT NULL
               AND row_id > min(row_id) OVER (PARTITION BY file_path, machine, program)
               AS repeated_name,
           {finite:cloth_cm + length_cm + loom_width_cm} IS NULL AS missing_measure,
           NOT missing_measure AND cloth_area IS NULL AS no_cloth_area
    FROM loom_programs JOIN program_areas USING (row_id)
    LEFT JOIN (SELECT DISTINCT file_path, machine, true AS is_queued FROM loom_queue)
        USING (file_path, machine)
)
SELECT row_id, issue, file_path, machine
FROM flags UNPIVOT (applies FOR issue IN (COLUMNS(* EXCLUDE (row_id, file_path, machine))))
WHERE applies
