SELECT * FROM (
    SELECT sku, month, size, design,
           COLUMNS(* EXCLUDE (sku, month, size, design, collection))::DOUBLE
    FROM demand_features
) UNPIVOT (x FOR variable IN (COLUMNS(* EXCLUDE (sku, month, size, design))))
