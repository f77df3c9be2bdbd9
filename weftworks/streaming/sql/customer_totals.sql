SELECT customer_id, line_count, total_sales, last_order, value_tier FROM customer_value_tiers
