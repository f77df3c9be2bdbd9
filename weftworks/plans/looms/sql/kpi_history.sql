SELECT site, snapshot_date, machine, file_path, program_area, cloth_area, cloth_pct
FROM loom_area_kpis JOIN planning_files USING (file_path, snapshot_date) WHERE is_current
