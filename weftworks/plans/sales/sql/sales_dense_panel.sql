WITH grid AS (
    SELECT sku, unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH)
                        FROM sales_typed_lines))::DATE AS month
    FROM (SELECT DISTINCT sku FROM sales_monthly_facts WHERE design IS NOT NULL)
)
SELECT sku, month,
       coalesce(last_value(collection IGNORE NULLS) OVER so_far,
                first_value(collection IGNORE NULLS) OVER later) AS collection,
       coalesce(last_value(design IGNORE NULLS) OVER so_far,
                first_value(design IGNORE NULLS) OVER later) AS design,
       coalesce(last_value(size IGNORE NULLS) OVER so_far,
                first_value(size IGNORE NULLS) OVER later) AS size,
       CASE WHEN month(month) <= 4 THEN 'low'
            WHEN month(month) BETWEEN 8 AND 11 THEN 'high' ELSE 'mid' END AS season,
       coalesce(net_qty, 0) AS net_qty, if(net_qty > 0, net_qty, NULL) AS sold_qty,
       if(net_qty > 0, coalesce(price, 0), 0) AS price,
       if(net_qty > 0, coalesce(cost_ratio, 0), 0) AS cost_ratio
FROM grid LEFT JOIN sales_monthly_facts USING (sku, month)
WINDOW so_far AS (PARTITION BY sku ORDER BY month),
       later AS (PARTITION BY sku ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
