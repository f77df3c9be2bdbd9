-- Grows subsets in row order. Of those with the same size, sum and last row, only the first can win.
WITH RECURSIVE subsets AS (
    SELECT file_path, machine, tier_cm, gap_seconds, 0::DECIMAL(38, 6) AS total,
           NULL::BIGINT AS last_id, []::BIGINT[] AS ids
    FROM exact_tiers WHERE status = 'boundary'
    UNION ALL
    SELECT file_path, machine, tier_cm, gap_seconds, total + exact_hours, row_id,
           min(list_append(ids, row_id))
    FROM subsets JOIN usable_programs USING (file_path, machine, tier_cm)
    WHERE len(ids) < 6 AND total * 3600 < gap_seconds AND (last_id IS NULL OR row_id > last_id)
    GROUP BY ALL
)
SELECT file_path, machine, total, ids FROM subsets WHERE total * 3600 >= gap_seconds
QUALIFY row_number() OVER (PARTITION BY file_path, machine ORDER BY total, len(ids), ids) = 1
