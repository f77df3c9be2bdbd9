WITH errors AS (
    SELECT month, net_qty, net_qty - (sku_lag1 + sku_lag2 + sku_lag3) / 3 AS miss
    FROM demand_features QUALIFY dense_rank() OVER (ORDER BY month) > 3
)
SELECT month, count(*) AS row_count, avg(abs(miss)) AS mae, avg(miss * miss) AS mse,
       sqrt(mse) AS rmse,
       CASE WHEN min(net_qty) < max(net_qty) THEN 1 - mse / var_pop(net_qty) END AS r2
FROM errors GROUP BY month
