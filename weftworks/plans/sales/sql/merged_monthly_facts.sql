WITH loads AS (
    SELECT raw.sku, month, max(loaded_at) AS last_loaded_at,
           count(DISTINCT (loaded_at < DATE '2024-07-01', loaded_at < DATE '2024-12-01'))
               AS load_count
    FROM carpet_sales raw JOIN sales_typed_lines USING (row_id) GROUP BY ALL
)
SELECT sku, month, line_count, net_qty, collection, design, size, load_count, last_loaded_at
FROM sales_monthly_facts JOIN loads USING (sku, month)
