WITH texts AS (SELECT COLUMNS(*)::VARCHAR, postal_code IS NOT NULL AS is_kept FROM order_lines)
SELECT column_name,
       CASE WHEN column_name IN ('row_id', 'order_id') THEN 'bigint'
            WHEN column_name = 'sales' THEN 'decimal(18,2)' ELSE 'string' END AS data_type,
       count(*) AS row_count, count(cell) AS non_null, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       count(*) FILTER (is_kept AND cell IS NULL) AS nulls_after_drop
FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE is_kept)))
GROUP BY column_name
