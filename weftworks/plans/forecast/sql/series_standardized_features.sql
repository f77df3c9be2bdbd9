WITH fitted AS (
    SELECT size, design, variable, avg(x) AS mean, stddev_pop(x) AS deviation
    FROM feature_values WHERE month < DATE '2024-12-01' GROUP BY ALL
), scores AS (
    SELECT sku, month, size, design, month < DATE '2024-12-01' AS is_train, 'z_' || variable AS name,
           {snap_to_zero:(x - mean) / if(deviation < 1e-9, 1, deviation)} AS z
    FROM feature_values LEFT JOIN fitted USING (size, design, variable)
)
SELECT * FROM scores PIVOT (first(z) FOR name IN (
    'z_price', 'z_cost_ratio', 'z_year', 'z_month_no', 'z_season_high', 'z_season_low',
    'z_season_mid', 'z_sku_lag1', 'z_sku_lag2', 'z_sku_lag3', 'z_design_lag1', 'z_design_lag2',
    'z_design_lag3', 'z_design_sales_mean', 'z_collection_sales_mean'))
