WITH products AS (
    SELECT region, order_year, product_name, count(*) AS line_count,
           coalesce(sum(sales), 0)::DECIMAL(28, 2) AS total_sales
    FROM dated_order_lines
    WHERE region IS NOT NULL AND order_year IS NOT NULL AND product_name IS NOT NULL
    GROUP BY ALL
)
SELECT region, order_year,
       row_number() OVER (PARTITION BY region, order_year ORDER BY total_sales DESC, product_name)
           AS position,
       product_name, line_count, total_sales
FROM products QUALIFY position <= 10
