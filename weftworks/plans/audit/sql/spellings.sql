SELECT column_name, spelling, count(*) AS row_count
FROM folded_price_lists UNPIVOT (spelling FOR column_name IN (item_name, brand)) GROUP BY ALL
