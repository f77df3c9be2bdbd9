WITH dated AS (
    SELECT *, {day_first_time:order_date_raw} AS ordered, {day_first_time:ship_date_raw} AS shipped
    FROM order_lines
), flags AS (
    SELECT row_id, order_id, postal_code IS NULL AS no_postal_code, order_id IS NULL AS no_order_id,
           customer_id IS NULL AS no_customer, sales IS NULL AS no_sales,
           ordered IS NULL AS bad_order_date, shipped IS NULL AS bad_ship_date,
           shipped < ordered AS shipped_before_ordered
    FROM dated
)
SELECT row_id, issue, order_id
FROM flags UNPIVOT (applies FOR issue IN (COLUMNS(* EXCLUDE (row_id, order_id))))
WHERE applies
