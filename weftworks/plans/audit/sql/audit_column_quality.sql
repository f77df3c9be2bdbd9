SELECT version_no, column_name, count(*) AS row_count,
       count(*) FILTER (raw_value IS NULL) AS missing, count(*) FILTER (stripped = '') AS blank,
       count(*) FILTER (stripped NOT IN ('', raw_value)) AS padded,
       count(*) FILTER (column_name = 'price_raw' AND stripped <> '' AND number IS NULL)
           AS unparsable,
       max(length(raw_value)) AS max_length
FROM price_list_cells GROUP BY ALL
