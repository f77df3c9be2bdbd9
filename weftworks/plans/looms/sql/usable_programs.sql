SELECT row_id, file_path, machine, program, hours, hours::DECIMAL(24, 6) AS exact_hours,
       coalesce({finite:cloth_cm}, 0) AS tier_cm
FROM loom_programs WHERE program IS NOT NULL AND isfinite(hours) AND hours >= 0
