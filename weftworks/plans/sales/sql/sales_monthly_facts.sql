SELECT sku, month, count(*) AS line_count, {snap_to_zero:sum(quantity)} AS net_qty,
       sum(price) AS price, sum(cost_ratio) AS cost_ratio,
       arg_max(collection, row_id) AS collection, arg_max(design, row_id) AS design,
       arg_max(size, row_id) AS size
FROM sales_clean_lines WHERE sku IS NOT NULL GROUP BY sku, month
