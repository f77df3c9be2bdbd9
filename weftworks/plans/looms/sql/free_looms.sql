SELECT * EXCLUDE row_id FROM queue_reports
QUALIFY row_id = min(row_id) OVER (PARTITION BY file_path, machine) AND free_seconds > 0
