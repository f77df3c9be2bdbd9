WITH customers AS (
    SELECT customer_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
           coalesce(sum(sales), 0)::DECIMAL(28, 2) AS total_sales,
           min(order_date) AS first_order, max(order_date) AS last_order
    FROM dated_order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
), sorted AS (
    SELECT list(total_sales ORDER BY total_sales) AS totals, count(*) - 1 AS top
    FROM dated_order_lines JOIN customers USING (customer_id)
), edges AS (
    -- Three times each edge, which is exact in cents.
    SELECT totals[top // 3 + 1] * (3 - top % 3) + totals[(top + 2) // 3 + 1] * (top % 3) AS low,
           totals[2 * top // 3 + 1] * (3 - 2 * top % 3)
               + totals[(2 * top + 2) // 3 + 1] * (2 * top % 3) AS high
    FROM sorted
)
SELECT *, CASE WHEN 3 * total_sales <= (SELECT low FROM edges) THEN 'Low'
               WHEN 3 * total_sales <= (SELECT high FROM edges) THEN 'Mid'
               ELSE 'High' END AS value_tier,
       (SELECT low / 3 FROM edges) AS low_edge, (SELECT high / 3 FROM edges) AS high_edge
FROM customers
