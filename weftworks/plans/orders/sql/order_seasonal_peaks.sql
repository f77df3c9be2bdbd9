SELECT month(month) AS month_no, monthname(month) AS month_name, count(*) AS year_count,
       avg(total_sales) AS mean_sales,
       avg(total_sales) / (SELECT nullif(avg(total_sales), 0) FROM order_sales_trend)
           AS seasonal_index,
       rank() OVER (ORDER BY avg(total_sales) DESC) AS peak_rank, peak_rank <= 3 AS is_peak
FROM order_sales_trend GROUP BY month_no, month_name
