WITH prices AS (SELECT row_id, {plain_number:price_raw} AS price FROM price_lists)
SELECT old_version, new_version, item_id, a.price AS old_price, b.price AS new_price,
       100 * (b.price - a.price) / nullif(abs(a.price), 0) AS change_pct
FROM item_transitions JOIN prices a ON a.row_id = old_row JOIN prices b ON b.row_id = new_row
WHERE 100 * abs(b.price - a.price) > 25 * abs(a.price)
