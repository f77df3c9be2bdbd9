WITH demand AS (SELECT size, design, month, sum(net_qty) AS x FROM sales_dense_panel GROUP BY ALL),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT month) FROM demand)) AS month
    FROM (SELECT DISTINCT size, design FROM demand)
), centred AS (
    SELECT size, design, month, coalesce(x, 0) - avg(coalesce(x, 0)) OVER series AS x,
           var_pop(coalesce(x, 0)) OVER series * count(*) OVER series AS spread
    FROM grid LEFT JOIN demand USING (size, design, month)
    WINDOW series AS (PARTITION BY size, design)
)
SELECT size, design, datediff('month', a.month, b.month) AS lag_months,
       CASE WHEN max(a.spread) > 1e-18 THEN {snap_to_zero:sum(a.x * b.x) / max(a.spread)} END
           AS autocorrelation
FROM centred a JOIN centred b USING (size, design)
WHERE lag_months BETWEEN 1 AND 12
GROUP BY size, design, lag_months
