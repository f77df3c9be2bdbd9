SELECT size, design, regexp_replace(design, '[^A-Za-z]', '', 'g') AS family,
       trim(regexp_replace(design, '\P{Nd}+', '_', 'g'), '_') AS numbers,
       if({plain_number:split_part(size, 'X', 2)} > 1000, 'roll', 'piece') AS unit_kind,
       (unit_kind = 'roll')::BIGINT AS is_roll, count(DISTINCT sku) AS sku_count,
       count(*) FILTER (month < DATE '2024-12-01') AS train_rows,
       count(*) - train_rows AS test_rows, count(*) >= 7 AS enough_history,
       sum(sum(net_qty)) OVER (PARTITION BY design) AS design_total,
       first(net_qty ORDER BY month, sku) FILTER (month >= DATE '2024-12-01') AS actual
FROM sales_dense_panel GROUP BY size, design
