SELECT line.size, line.design, month, count(*) AS line_count,
       coalesce(sum(quantity) FILTER (quantity > 0), 0) AS gross_qty,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0) AS returned_qty,
       count(*) FILTER (loaded_at >= last_day(month) + 8) AS late_lines,
       max(loaded_at) AS last_loaded_at
FROM sales_typed_lines line JOIN carpet_sales USING (row_id)
WHERE line.design IS NOT NULL GROUP BY line.size, line.design, month
