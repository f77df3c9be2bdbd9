WITH counts AS (
    SELECT column_name, spelled, count(*) AS row_count
    FROM order_lines
    UNPIVOT (spelled FOR column_name IN (customer_id, ship_mode, segment, region, state, category))
    WHERE {fold:spelled} IS NOT NULL GROUP BY ALL
)
SELECT column_name, spelled AS "variant", row_count, first(spelled) OVER alike AS usual,
       first(row_count) OVER alike AS usual_count
FROM counts
WINDOW alike AS (PARTITION BY column_name, {fold:spelled} ORDER BY row_count DESC, spelled)
QUALIFY spelled <> usual
