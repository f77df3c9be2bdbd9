SELECT row_id, version_no, item_name AS folded_name, count(*) OVER item AS group_size,
       min(row_id) OVER item AS keeper_row_id, row_id = keeper_row_id AS is_keeper
FROM folded_price_lists WHERE item_name IS NOT NULL
WINDOW item AS (PARTITION BY version_no, item_name, brand, unit)
QUALIFY group_size > 1
