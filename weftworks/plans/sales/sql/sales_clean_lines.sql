WITH imputed AS (
    SELECT * REPLACE (coalesce(area, avg(area) OVER ()) AS area,
                      coalesce(cost, avg(cost) OVER ()) AS cost,
                      coalesce(amount_usd, avg(amount_usd) OVER ()) AS amount_usd)
    FROM sales_typed_lines
), named AS (
    SELECT row_id, clean_label
    FROM carpet_sales LEFT JOIN collection_label_cleanup ON collection = label
)
SELECT row_id, month, sku, clean_label AS collection, design, size, quantity, area,
       CASE WHEN area = 0 AND amount > 0 THEN 700000
            WHEN area = 0 AND amount < 0 THEN 40000
            WHEN area <> 0 AND amount IS NOT NULL THEN least(greatest(amount / area, 40000), 700000)
       END AS unit_price,
       (unit_price - min(unit_price) OVER ())
           / coalesce(nullif(max(unit_price) OVER () - min(unit_price) OVER (), 0), 1) AS price,
       cost / nullif(amount_usd, 0) AS cost_ratio
FROM imputed JOIN named USING (row_id)
