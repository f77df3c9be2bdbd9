WITH totals AS (
    SELECT collection, month, coalesce(sum(sold_qty), 0) AS sold_total,
           count(*) FILTER (net_qty > 0) AS selling_skus
    FROM sales_dense_panel WHERE collection IS NOT NULL GROUP BY ALL
)
SELECT this.*,
       coalesce(avg(this.sold_total) OVER (PARTITION BY this.collection ORDER BY this.month
                                           ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0)
           AS trailing_mean,
       earlier.sold_total AS prior_year_total,
       this.sold_total / nullif(earlier.sold_total, 0) AS year_ratio
FROM totals this LEFT JOIN totals earlier
    ON earlier.collection = this.collection AND earlier.month = this.month - INTERVAL 12 MONTH
