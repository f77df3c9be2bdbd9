WITH exact AS (
    SELECT file_path, machine, len(split(coalesce(lane_path, ''), 'x')) AS lanes,
           try_cast(COLUMNS('_cm$') AS DECIMAL(19, 6))
    FROM loom_programs SEMI JOIN loom_chosen_programs USING (file_path, machine, program)
), areas AS (
    SELECT file_path, machine, loom_width_cm * length_cm AS woven,
           cloth_cm * length_cm + [0, 2 * length_cm - lane1_cm - lane2_cm,
                                   3 * length_cm - lane1_cm - lane2_cm - lane3_cm][lanes] AS cloth
    FROM exact WHERE loom_width_cm + length_cm + cloth_cm IS NOT NULL
), sums AS (
    SELECT file_path, machine, sum(woven) AS woven,
           CASE WHEN count(cloth) = count(*) THEN sum(cloth) END AS cloth
    FROM areas GROUP BY ALL
)
SELECT file_path, machine, snapshot_date, {two_decimals:woven / 10000} AS program_area,
       {two_decimals:cloth / 10000} AS cloth_area, {two_decimals:100 * cloth / woven} AS cloth_pct
FROM sums JOIN planning_files USING (file_path) WHERE woven <> 0
