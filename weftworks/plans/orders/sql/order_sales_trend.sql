WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date),
                                  INTERVAL 1 MONTH))::DATE AS month
    FROM dated_order_lines
), totals AS (
    SELECT month, count(row_id) AS line_count, coalesce(sum(sales), 0)::DECIMAL(28, 2) AS total_sales
    FROM months LEFT JOIN dated_order_lines ON month = date_trunc('month', order_date)
    GROUP BY month
)
SELECT this.*, (this.total_sales - m.total_sales)::DECIMAL(28, 2) AS month_change,
       (this.total_sales - y.total_sales)::DECIMAL(28, 2) AS year_change,
       100 * month_change / nullif(m.total_sales, 0) AS month_change_pct,
       100 * year_change / nullif(y.total_sales, 0) AS year_change_pct
FROM totals this
LEFT JOIN totals m ON m.month = this.month - INTERVAL 1 MONTH
LEFT JOIN totals y ON y.month = this.month - INTERVAL 12 MONTH
