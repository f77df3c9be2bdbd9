WITH dated AS (
    SELECT row_id, sku, period_raw, loaded_at, {iso_time:period_raw} AS sold_at,
           date_trunc('month', sold_at)::DATE AS month
    FROM carpet_sales WHERE sold_at IS NOT NULL
), months AS (
    SELECT month, count(*) AS lines,
           date_diff('month', lag(month) OVER (ORDER BY month), month) > 12 AS is_apart
    FROM dated GROUP BY month
), stretches AS (
    SELECT month, lines, count(*) FILTER (is_apart) OVER (ORDER BY month) AS stretch FROM months
), issues AS (
    SELECT row_id, sku, period_raw, loaded_at, unnest([
        CASE WHEN stretch <> (SELECT stretch FROM stretches GROUP BY 1 ORDER BY -sum(lines), 1 LIMIT 1)
             THEN 'far_from_other_sales' END,
        CASE WHEN sold_at > loaded_at THEN 'after_its_load' END,
        CASE WHEN sold_at + INTERVAL 90 DAY <= loaded_at THEN 'long_before_its_load' END]) AS issue
    FROM dated JOIN stretches USING (month)
)
SELECT * FROM issues WHERE issue IS NOT NULL
