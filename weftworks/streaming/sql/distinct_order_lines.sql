SELECT DISTINCT * EXCLUDE row_id FROM order_lines
