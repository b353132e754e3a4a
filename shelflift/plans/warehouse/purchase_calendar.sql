-- The calendar from the first purchase to the last.
WITH days AS (
    SELECT unnest(generate_series(min(transaction_date)::DATE, max(transaction_date)::DATE,
                                  INTERVAL 1 DAY))::DATE AS day
    FROM purchases
)
SELECT strftime(day, '%Y%m%d')::INTEGER AS date_sk, day AS full_date, year(day)::INTEGER AS year,
       quarter(day)::INTEGER AS quarter, month(day)::INTEGER AS month, monthname(day) AS month_name,
       week(day)::INTEGER AS week, (isodow(day) - 1)::INTEGER AS day_of_week,
       dayname(day) AS day_name, isodow(day) >= 6 AS is_weekend
FROM days
