WITH designs AS (SELECT design, month, sum(sold_qty) AS sold FROM sales_dense_panel GROUP BY ALL)
SELECT p.sku, p.month, p.collection, p.design, p.size, net_qty, price, cost_ratio,
       year(p.month) AS year, month(p.month) AS month_no, (season = 'high')::BIGINT AS season_high,
       (season = 'low')::BIGINT AS season_low, (season = 'mid')::BIGINT AS season_mid,
       coalesce(lag(sold_qty, 1) OVER history, 0) AS sku_lag1,
       coalesce(lag(sold_qty, 2) OVER history, 0) AS sku_lag2,
       coalesce(lag(sold_qty, 3) OVER history, 0) AS sku_lag3,
       coalesce(d1.sold, 0) AS design_lag1, coalesce(d2.sold, 0) AS design_lag2,
       coalesce(d3.sold, 0) AS design_lag3, recent_mean AS design_sales_mean,
       coalesce(trailing_mean, 0) AS collection_sales_mean
FROM sales_dense_panel p
LEFT JOIN collection_sales_trend c ON c.collection = p.collection AND c.month = p.month
LEFT JOIN designs d1 ON d1.design = p.design AND d1.month = p.month - INTERVAL 1 MONTH
LEFT JOIN designs d2 ON d2.design = p.design AND d2.month = p.month - INTERVAL 2 MONTH
LEFT JOIN designs d3 ON d3.design = p.design AND d3.month = p.month - INTERVAL 3 MONTH
JOIN recent_months_demand ON level = 'design' AND name = p.design
WINDOW history AS (PARTITION BY sku ORDER BY p.month)
