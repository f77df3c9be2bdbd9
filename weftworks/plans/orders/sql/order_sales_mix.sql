SELECT dimension, member, count(*) AS line_count,
       coalesce(sum(sales), 0)::DECIMAL(28, 2) AS total_sales,
       100 * total_sales / nullif(sum(total_sales) OVER (PARTITION BY dimension), 0) AS share_pct,
       rank() OVER (PARTITION BY dimension ORDER BY total_sales DESC) AS sales_rank
FROM order_lines_enriched
UNPIVOT INCLUDE NULLS (member FOR dimension IN (category, segment, ship_mode, value_tier))
GROUP BY dimension, member
