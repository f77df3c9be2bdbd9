WITH totals AS (
    SELECT family, sum(forecast) AS forecast_total, coalesce(sum(actual), 0) AS actual_total
    FROM baseline_forecast_report GROUP BY family
), shares AS (
    SELECT *,
           {two_decimals:100 * forecast_total / nullif(sum(forecast_total) OVER (), 0)}
               AS forecast_pct,
           {two_decimals:100 * actual_total / nullif(sum(actual_total) OVER (), 0)} AS actual_pct
    FROM totals
)
SELECT *, if(forecast_pct IS NULL, NULL, rank() OVER (ORDER BY forecast_pct DESC)) AS forecast_rank,
       if(actual_pct IS NULL, NULL, rank() OVER (ORDER BY actual_pct DESC)) AS actual_rank
FROM shares
