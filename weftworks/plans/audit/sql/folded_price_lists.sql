SELECT * REPLACE ({fold:item_name} AS item_name, {fold:brand} AS brand, {fold:unit} AS unit)
FROM price_lists
