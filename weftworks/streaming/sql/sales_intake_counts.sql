SELECT loaded_at::DATE AS load_date, status, count(*) AS line_count, min(row_id) AS first_row_id,
       max(row_id) AS last_row_id
FROM carpet_sales JOIN sales_line_validation USING (row_id) GROUP BY ALL
