WITH dated AS (SELECT *, max(month) OVER () AS last_month FROM sales_dense_panel)
SELECT level, name, last_month, (last_month + INTERVAL 1 MONTH)::DATE AS next_month,
       coalesce(sum(sold_qty) FILTER (datediff('month', month, last_month) = 1), 0) AS qty_1,
       coalesce(sum(sold_qty) FILTER (datediff('month', month, last_month) = 2), 0) AS qty_2,
       coalesce(sum(sold_qty) FILTER (datediff('month', month, last_month) = 3), 0) AS qty_3,
       (qty_1 + qty_2 + qty_3) / 3 AS recent_mean
FROM dated UNPIVOT (name FOR level IN (design, collection))
GROUP BY level, name, last_month
