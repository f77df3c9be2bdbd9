SELECT concat_ws(',', if(grouping(order_year) = 0, 'order_year', NULL),
                      if(grouping(region) = 0, 'region', NULL),
                      if(grouping(segment) = 0, 'segment', NULL),
                      if(grouping(value_tier) = 0, 'value_tier', NULL)) AS grouped_by,
       order_year, region, segment, value_tier, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(sales), 0)::DECIMAL(28, 2) AS total_sales, avg(ship_days) AS mean_ship_days
FROM order_lines_enriched GROUP BY CUBE (order_year, region, segment, value_tier)
