SELECT row_id, len(split(coalesce(lane_path, ''), 'x')) AS lanes,
       {finite:loom_width_cm * length_cm / 10000} AS program_area,
       {finite:(cloth_cm * length_cm + [0, 2 * length_cm - lane1_cm - lane2_cm,
                3 * length_cm - lane1_cm - lane2_cm - lane3_cm][lanes]) / 10000} AS cloth_area
FROM loom_programs
