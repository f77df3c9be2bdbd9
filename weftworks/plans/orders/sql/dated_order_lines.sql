WITH parsed AS (
    SELECT * REPLACE ({day_first_time:order_date_raw} AS order_date_raw,
                      {day_first_time:ship_date_raw} AS ship_date_raw)
    FROM order_lines WHERE postal_code IS NOT NULL
), renamed AS (
    SELECT * RENAME (order_date_raw AS order_date, ship_date_raw AS ship_date) FROM parsed
)
SELECT *, floor((epoch(ship_date) - epoch(order_date)) / 86400)::BIGINT AS ship_days,
       year(order_date) AS order_year, monthname(order_date) AS order_month,
       dayname(order_date) AS order_weekday
FROM renamed
