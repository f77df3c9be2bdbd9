SELECT row_id, version_no, column_name, raw_value, {strip:raw_value} AS stripped,
       {plain_number:raw_value} AS number
FROM price_lists
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (item_name, brand, unit, price_raw, note))
