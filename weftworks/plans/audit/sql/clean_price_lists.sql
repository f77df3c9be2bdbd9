WITH repaired AS (
    SELECT row_id, version_no, item_id, coalesce(n.correction, item_name) AS item_name,
           coalesce(b.correction, brand) AS brand, unit, {plain_number:price_raw} AS price
    FROM folded_price_lists ANTI JOIN audit_rule_violations USING (row_id)
    LEFT JOIN audit_spelling_corrections n ON n.column_name = 'item_name' AND n.spelling = item_name
    LEFT JOIN audit_spelling_corrections b ON b.column_name = 'brand' AND b.spelling = brand
)
SELECT *, count(*) OVER item AS merged_rows FROM repaired
WINDOW item AS (PARTITION BY version_no, item_name, brand, unit, if(item_name IS NULL, row_id, 0))
QUALIFY row_id = min(row_id) OVER item
