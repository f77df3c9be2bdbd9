WITH named AS (
    SELECT DISTINCT file_path, split(file_path, 'LoomAllocation')[-1][:8] AS digits
    FROM loom_queue WHERE contains(file_path, 'LoomAllocation')
), dated AS (
    SELECT file_path, split_part(file_path, '/', 1) AS site,
           try_strptime(digits, '%Y%m%d')::DATE AS snapshot_date
    FROM named WHERE regexp_full_match(digits, '\d{8}')
)
SELECT *, file_path = max(file_path) OVER (PARTITION BY site, snapshot_date) AS is_current
FROM dated WHERE snapshot_date IS NOT NULL
