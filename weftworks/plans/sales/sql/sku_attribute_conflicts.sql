WITH seen AS (
    SELECT sku, attribute, cell, count(*) AS lines, max(row_id) AS last_row
    FROM sales_clean_lines UNPIVOT (cell FOR attribute IN (collection, design, size))
    WHERE sku IS NOT NULL GROUP BY ALL
)
SELECT sku, attribute, count(*) AS value_count, first(cell ORDER BY lines DESC, cell) AS main_value,
       max(lines) AS main_lines, (sum(lines) - max(lines))::BIGINT AS other_lines,
       arg_max(cell, last_row) AS last_value
FROM seen GROUP BY sku, attribute HAVING count(*) > 1
