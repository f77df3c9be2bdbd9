WITH pairs AS (
    SELECT lag(version_no) OVER (ORDER BY version_no) AS old_version, version_no AS new_version
    FROM (SELECT DISTINCT version_no FROM price_lists) QUALIFY old_version IS NOT NULL
)
SELECT old_version, new_version, item_id,
       min(row_id) FILTER (version_no = old_version) AS old_row,
       min(row_id) FILTER (version_no = new_version) AS new_row
FROM pairs JOIN listed_items ON version_no IN (old_version, new_version) GROUP BY ALL
