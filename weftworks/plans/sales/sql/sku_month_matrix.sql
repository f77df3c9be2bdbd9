WITH cells AS (
    SELECT sku, year(month) AS year, strftime(month, 'm%m') AS cell, coalesce(sold_qty, 0) AS sold,
           sum(sold) OVER (PARTITION BY sku, year) AS year_total
    FROM sales_dense_panel
)
SELECT * EXCLUDE year_total, year_total
FROM cells PIVOT (sum(sold) FOR cell IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06',
                                         'm07', 'm08', 'm09', 'm10', 'm11', 'm12'))
