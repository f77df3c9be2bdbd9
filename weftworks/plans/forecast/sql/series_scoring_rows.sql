WITH dated AS (SELECT *, max(month) OVER () + INTERVAL 1 MONTH AS next_month FROM demand_features)
SELECT size, design, sku AS source_sku, month AS source_month,
       * EXCLUDE (size, design, sku, month, net_qty, next_month)
         REPLACE (year(next_month) AS year, month(next_month) AS month_no)
FROM dated
QUALIFY row_number() OVER (PARTITION BY size, design ORDER BY month DESC, sku DESC) = 1
