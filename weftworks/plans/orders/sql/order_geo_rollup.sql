SELECT CASE grouping(region, state) WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'total' END
           AS level,
       region, state, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(sales), 0)::DECIMAL(28, 2) AS total_sales
FROM dated_order_lines GROUP BY ROLLUP (region, state)
