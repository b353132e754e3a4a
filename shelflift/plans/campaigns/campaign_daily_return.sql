-- Daily and cumulative revenue through each flight.
WITH bought AS (SELECT DISTINCT * FROM purchases),
days AS (SELECT DATE '2024-01-01' + i::INTEGER AS day FROM range(366) r(i)),
daily AS (
    SELECT c.campaign_id, budget_usd, day, count(transaction_id) AS txn_count,
           coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM campaigns c JOIN days ON day BETWEEN start_date AND end_date
    LEFT JOIN (FROM bought WHERE ad_exposed) p
        ON p.campaign_id = c.campaign_id AND transaction_date::DATE = day
    GROUP BY ALL
)
SELECT campaign_id, day AS flight_date, txn_count, revenue,
       (sum(revenue) OVER so_far)::DECIMAL(22, 2) AS cumulative_revenue,
       (sum(revenue) OVER so_far)::DOUBLE / nullif(budget_usd, 0) AS cumulative_roas
FROM daily WINDOW so_far AS (PARTITION BY campaign_id ORDER BY day)
