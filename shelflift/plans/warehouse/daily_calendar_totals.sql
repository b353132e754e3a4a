-- The calendar of 2024 with each day's purchases.
WITH bought AS (SELECT DISTINCT * FROM purchases),
days AS (SELECT DATE '2024-01-01' + i::INTEGER AS day FROM range(366) r(i))
SELECT strftime(day, '%Y%m%d')::INTEGER AS date_sk, day AS full_date, year(day)::INTEGER AS year,
       quarter(day)::INTEGER AS quarter, month(day)::INTEGER AS month, monthname(day) AS month_name,
       week(day)::INTEGER AS week, (isodow(day) - 1)::INTEGER AS day_of_week,
       dayname(day) AS day_name, isodow(day) >= 6 AS is_weekend,
       count(transaction_id) AS txn_count, count(*) FILTER (ad_exposed) AS exposed_count,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_revenue
FROM days LEFT JOIN bought ON transaction_date::DATE = day GROUP BY day
