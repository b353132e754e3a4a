-- Each purchase split among the campaigns seen within 30 days.
WITH bought AS (SELECT DISTINCT * FROM purchases),
steps AS (
    SELECT * FROM bought SEMI JOIN customers USING (customer_id) WHERE transaction_date IS NOT NULL
),
touches AS (
    SELECT * FROM steps SEMI JOIN campaigns USING (campaign_id) WHERE ad_exposed
),
seen AS (
    SELECT s.transaction_id, coalesce(s.total_amount, 0)::DOUBLE AS amount, met.campaign_id,
           count(*) OVER (PARTITION BY s.transaction_id) AS ways
    FROM steps s JOIN (SELECT DISTINCT customer_id, campaign_id FROM touches) met USING (customer_id)
    ASOF JOIN touches t ON t.customer_id = s.customer_id AND t.campaign_id = met.campaign_id
                       AND t.transaction_date <= s.transaction_date
    WHERE t.transaction_date >= s.transaction_date - INTERVAL 30 DAY
)
SELECT campaign_id, count(*) AS assisted_purchases, fsum(1 / ways) AS attributed_transactions,
       fsum(amount / ways) AS attributed_revenue, attributed_revenue / nullif(budget_usd, 0) AS roas
FROM seen JOIN campaigns USING (campaign_id) GROUP BY campaign_id, budget_usd
