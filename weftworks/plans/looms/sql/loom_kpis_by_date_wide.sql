WITH days AS (
    SELECT site, machine, map(list(day(snapshot_date)), list([cloth_pct, program_area, cloth_area])) AS k
    FROM kpi_history WHERE snapshot_date BETWEEN DATE '2025-05-19' AND DATE '2025-05-23'
    GROUP BY site, machine
)
SELECT site, machine,
       k[19][1] AS pct_20250519, k[19][2] AS area_20250519, k[19][3] AS cloth_20250519,
       k[20][1] AS pct_20250520, k[20][2] AS area_20250520, k[20][3] AS cloth_20250520,
       k[21][1] AS pct_20250521, k[21][2] AS area_20250521, k[21][3] AS cloth_20250521,
       k[22][1] AS pct_20250522, k[22][2] AS area_20250522, k[22][3] AS cloth_20250522,
       k[23][1] AS pct_20250523, k[23][2] AS area_20250523, k[23][3] AS cloth_20250523
FROM days
