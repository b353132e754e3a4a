-- Shared buyers of every two campaigns.
WITH buyers AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS size
    FROM (SELECT DISTINCT campaign_id, customer_id
          FROM purchases SEMI JOIN campaigns USING (campaign_id) SEMI JOIN customers USING (customer_id)
          WHERE ad_exposed)
)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, a.size AS buyers_a,
       b.size AS buyers_b, count(*) AS shared_buyers,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM buyers a JOIN buyers b ON a.customer_id = b.customer_id AND a.campaign_id < b.campaign_id
GROUP BY 1, 2, 3, 4
