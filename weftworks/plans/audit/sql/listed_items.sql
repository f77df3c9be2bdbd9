SELECT * FROM price_lists WHERE item_id IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY version_no, item_id)
