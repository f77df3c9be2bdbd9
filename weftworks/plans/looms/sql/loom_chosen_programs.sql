WITH named AS (
    SELECT *, first(hours) OVER (PARTITION BY file_path, machine, program ORDER BY row_id)
                  AS name_hours
    FROM usable_programs
)
SELECT row_id, file_path, machine, program, hours, tier_cm,
       if(status = 'whole', 'whole', 'cover') AS reason,
       row_number() OVER (PARTITION BY file_path, machine ORDER BY name_hours, tier_cm, row_id)
           AS position
FROM named JOIN exact_tiers USING (file_path, machine, tier_cm)
WHERE status = 'whole' OR row_id IN (SELECT unnest(ids) FROM best_covers)
