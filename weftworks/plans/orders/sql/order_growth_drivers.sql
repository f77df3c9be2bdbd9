WITH years AS (
    SELECT order_year AS reported FROM dated_order_lines
    INTERSECT SELECT order_year + 1 FROM dated_order_lines
), cells AS (
    SELECT reported, region, category,
           coalesce(sum(sales) FILTER (order_year = reported), 0)::DECIMAL(28, 2) AS total_sales,
           coalesce(sum(sales) FILTER (order_year < reported), 0)::DECIMAL(28, 2) AS prior_sales
    FROM years JOIN dated_order_lines ON order_year BETWEEN reported - 1 AND reported
    GROUP BY reported, region, category
)
SELECT * RENAME (reported AS order_year),
       (total_sales - prior_sales)::DECIMAL(28, 2) AS sales_change,
       100 * sales_change / nullif(sum(sales_change) OVER (PARTITION BY reported), 0)
           AS contribution_pct,
       rank() OVER (PARTITION BY reported ORDER BY abs(sales_change) DESC) AS driver_rank
FROM cells
