WITH exports AS (
    SELECT 'sales_workbooks' AS folder, file_path, content FROM sales_workbooks
    UNION ALL
    SELECT 'order_files', file_path, encode(content) FROM order_files
)
SELECT folder, file_path, min(file_path) OVER (PARTITION BY folder, content) AS original,
       octet_length(content) AS length
FROM exports WHERE octet_length(content) > 0
QUALIFY file_path <> original
