WITH forecasts AS (
    SELECT size, design, family, numbers,
           {two_decimals:(sku_lag1 + sku_lag2 + sku_lag3) / 3} AS forecast, actual, design_total,
           row_number() OVER (PARTITION BY size, family
                              ORDER BY forecast DESC, round(design_total, 6) DESC, design) AS rank_f
    FROM series_catalog JOIN series_scoring_rows USING (size, design)
)
SELECT *, row_number() OVER (PARTITION BY size, family
                             ORDER BY round(actual, 6) DESC NULLS LAST, round(design_total, 6) DESC,
                                      rank_f) AS rank_real,
       abs(rank_f - rank_real) AS rank_gap
FROM forecasts
