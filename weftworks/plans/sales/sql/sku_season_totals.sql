SELECT sku, season, count(*) AS month_count, count(*) FILTER (net_qty > 0) AS selling_months,
       coalesce(sum(sold_qty), 0) AS sold_total,
       100 * sold_total / nullif(sum(sold_total) OVER (PARTITION BY sku), 0) AS share_pct
FROM sales_dense_panel GROUP BY sku, season
