SELECT row_id, month, sku, design, size, {plain_number:split_part(size, 'X', 2)} AS length_cm,
       {local_number:metres_raw} AS metres,
       coalesce(metres / nullif(length_cm * 0.01, 0), {finite:pieces}) AS quantity,
       {plain_number:area_raw} AS area, {local_number:amount_raw} AS amount,
       {plain_number:cost_raw} AS cost, {plain_number:amount_usd_raw} AS amount_usd
FROM carpet_sales JOIN sales_line_validation USING (row_id)
WHERE status = 'ok'
