WITH moved AS (
    SELECT old_version, new_version, t.item_id, item_name, old_row IS NULL AS is_added
    FROM item_transitions t JOIN folded_price_lists ON row_id = coalesce(old_row, new_row)
    WHERE (old_row IS NULL OR new_row IS NULL) AND item_name IS NOT NULL
), close AS MATERIALIZED (
    SELECT old_version, new_version, a.item_id AS old_item_id, b.item_id AS new_item_id,
           a.item_name AS old_name, b.item_name AS new_name
    FROM moved a JOIN moved b USING (old_version, new_version)
    WHERE b.is_added AND NOT a.is_added AND levenshtein(a.item_name, b.item_name) <= 8
)
SELECT *, {edit_distance:[old_name, new_name]} AS edits FROM close WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY old_version, old_item_id ORDER BY edits, new_item_id) = 1
