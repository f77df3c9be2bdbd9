SELECT file_path, machine, tier_cm, free_seconds, count(*) AS program_count,
       sum(exact_hours) AS tier_hours,
       sum(tier_hours) OVER (PARTITION BY file_path, machine ORDER BY tier_cm) - tier_hours
           AS hours_before,
       free_seconds - hours_before * 3600 AS gap_seconds,
       CASE WHEN tier_hours * 3600 < gap_seconds THEN 'whole'
            WHEN gap_seconds > 0 THEN 'boundary' ELSE 'unused' END AS status
FROM usable_programs JOIN free_looms USING (file_path, machine)
GROUP BY file_path, machine, tier_cm, free_seconds
