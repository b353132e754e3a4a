-- The number of known campaigns that each exposed customer met.
WITH bought AS (SELECT DISTINCT * FROM purchases),
exposed AS (
    SELECT transaction_id, customer_id, c.campaign_id, total_amount
    FROM bought p SEMI JOIN customers USING (customer_id)
    LEFT JOIN campaigns c ON c.campaign_id = p.campaign_id
    WHERE ad_exposed
)
SELECT customer_id, count(DISTINCT campaign_id) AS num_campaigns FROM exposed GROUP BY ALL
