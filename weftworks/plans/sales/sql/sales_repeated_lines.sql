SELECT min(row_id) AS keeper_row_id, sku, period_raw, count(*) AS copies,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       (copies - 1) * {local_number:amount_raw} AS excess_amount
FROM carpet_sales
GROUP BY period_raw, sku, collection, design, size, metres_raw, {finite:pieces}, area_raw,
         amount_raw, cost_raw, amount_usd_raw
HAVING count(*) > 1
