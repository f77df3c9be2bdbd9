SELECT file_path, machine, tier_cm, program_count AS candidates, gap_seconds / 3600 AS gap_hours,
       ids IS NOT NULL AS covered, coalesce(total, 0)::DOUBLE AS cover_hours,
       coalesce(len(ids), 0) AS cover_count, coalesce(array_to_string(ids, ','), '') AS row_ids
FROM exact_tiers LEFT JOIN best_covers USING (file_path, machine) WHERE status = 'boundary'
