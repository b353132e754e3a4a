-- The linear credit of each exposed purchase.
WITH bought AS (SELECT DISTINCT * FROM purchases),
exposed AS (
    SELECT transaction_id, customer_id, c.campaign_id, total_amount
    FROM bought p SEMI JOIN customers USING (customer_id)
    LEFT JOIN campaigns c ON c.campaign_id = p.campaign_id
    WHERE ad_exposed
)
SELECT transaction_id, customer_id, campaign_id,
       count(DISTINCT campaign_id) OVER (PARTITION BY customer_id) AS num_campaigns,
       1 / nullif(num_campaigns, 0) AS credit_txn,
       total_amount::DOUBLE / nullif(num_campaigns, 0) AS credit_revenue
FROM exposed
