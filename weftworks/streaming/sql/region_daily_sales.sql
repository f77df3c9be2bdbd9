SELECT order_date::DATE AS order_day, region, count(*) AS line_count,
       count(*) FILTER (sales < 0) AS refund_lines,
       coalesce(sum(sales), 0)::DECIMAL(28, 2) AS total_sales
FROM dated_order_lines WHERE order_date IS NOT NULL GROUP BY ALL
