SELECT row_id, date_trunc('month', {iso_time:period_raw})::DATE AS month,
       CASE WHEN month IS NULL THEN 'bad_date'
            WHEN month = DATE '2025-01-01' THEN 'excluded_month'
            WHEN len(split(size, 'X')) = 2
                 AND {plain_number:split_part(size, 'X', 2)} IS NOT NULL THEN 'ok'
            ELSE 'bad_size' END AS status
FROM carpet_sales
