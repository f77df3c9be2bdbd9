SELECT order_year, order_month, order_weekday, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count,
       coalesce(sum(sales), 0)::DECIMAL(28, 2) AS total_sales,
       100 * total_sales / nullif(sum(total_sales) OVER (PARTITION BY order_year, order_month), 0)
           AS month_share_pct
FROM dated_order_lines WHERE order_date IS NOT NULL
GROUP BY order_year, order_month, order_weekday
