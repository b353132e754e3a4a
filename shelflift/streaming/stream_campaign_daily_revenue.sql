-- Last-touch totals per campaign and day once all purchases have arrived.
WITH bought AS (SELECT DISTINCT * FROM purchases)
SELECT campaign_id, transaction_date::DATE AS purchase_date, c.channel, count(*) AS txn_count,
       count(DISTINCT customer_id) AS buyers,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
FROM bought JOIN campaigns c USING (campaign_id)
WHERE ad_exposed AND transaction_date IS NOT NULL GROUP BY ALL
