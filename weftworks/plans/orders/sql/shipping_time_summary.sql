SELECT order_year, region, ship_mode, count(*) AS line_count,
       count(*) FILTER (ship_days IS NULL) AS unknown_lines,
       count(*) FILTER (ship_days < 0) AS negative_lines, avg(ship_days) AS mean_days,
       quantile_cont(ship_days, 0.5) AS median_days, quantile_cont(ship_days, 0.9) AS p90_days,
       max(ship_days) AS max_days
FROM dated_order_lines GROUP BY ALL
