SELECT file_path, machine, tier_cm, program_count, tier_hours::DOUBLE AS tier_hours,
       hours_before::DOUBLE AS hours_before, free_seconds / 3600 AS free_hours, status
FROM exact_tiers
