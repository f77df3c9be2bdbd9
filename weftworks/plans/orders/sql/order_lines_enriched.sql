SELECT line.*, value_tier
FROM dated_order_lines line LEFT JOIN customer_value_tiers USING (customer_id)
