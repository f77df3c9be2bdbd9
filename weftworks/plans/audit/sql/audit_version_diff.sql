SELECT old_version, new_version, item_id, 'changed' AS change, a.column_name,
       a.raw_value AS old_value, b.raw_value AS new_value
FROM item_transitions
JOIN price_list_cells a ON a.row_id = old_row
JOIN price_list_cells b ON b.row_id = new_row AND b.column_name = a.column_name
WHERE a.raw_value IS DISTINCT FROM b.raw_value
UNION ALL
SELECT old_version, new_version, item_id, if(old_row IS NULL, 'added', 'removed'), NULL, NULL, NULL
FROM item_transitions WHERE old_row IS NULL OR new_row IS NULL
