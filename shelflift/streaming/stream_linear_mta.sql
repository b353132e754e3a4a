-- Linear credit per campaign once all purchases have arrived.
WITH bought AS (SELECT DISTINCT * FROM purchases),
touches AS (
    SELECT * FROM bought SEMI JOIN campaigns USING (campaign_id) WHERE ad_exposed
),
seen AS (
    SELECT customer_id, count(DISTINCT campaign_id) AS n
    FROM touches SEMI JOIN customers USING (customer_id) GROUP BY ALL
)
SELECT campaign_id, count(DISTINCT customer_id) AS buyers, fsum(1 / n) AS attributed_transactions,
       fsum(coalesce(total_amount, 0)::DOUBLE / n) AS attributed_revenue
FROM touches JOIN seen USING (customer_id) GROUP BY campaign_id
