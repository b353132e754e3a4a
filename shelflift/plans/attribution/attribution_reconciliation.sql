-- All exposed revenue in five buckets.
WITH bought AS (SELECT DISTINCT * FROM purchases),
touches AS (
    SELECT * FROM bought SEMI JOIN campaigns USING (campaign_id) WHERE ad_exposed
),
seen AS (
    SELECT customer_id, count(DISTINCT campaign_id) AS n
    FROM touches SEMI JOIN customers USING (customer_id) GROUP BY ALL
),
classed AS (
    SELECT coalesce(total_amount, 0) AS amount, n,
           CASE WHEN c.campaign_id IS NULL THEN 'no_campaign'
                WHEN campaign_name IS NULL OR c.channel IS NULL OR target_category IS NULL
                     OR budget_usd IS NULL THEN 'incomplete_campaign'
                WHEN n IS NULL THEN 'no_customer' END AS loss
    FROM bought p LEFT JOIN seen USING (customer_id)
    LEFT JOIN campaigns c ON c.campaign_id = p.campaign_id
    WHERE ad_exposed
),
parts AS (
    SELECT loss AS bucket, amount::DOUBLE AS amount FROM classed WHERE loss IS NOT NULL
    UNION ALL
    SELECT 'credited', amount::DOUBLE / n FROM classed WHERE loss IS NULL
    UNION ALL
    SELECT 'unassigned', amount::DOUBLE * (n - 1) / n FROM classed WHERE loss IS NULL
    UNION ALL
    SELECT unnest(['no_campaign', 'incomplete_campaign', 'no_customer', 'credited', 'unassigned']), 0
)
SELECT bucket, fsum(amount) AS revenue,
       100 * fsum(amount) / (SELECT nullif(sum(amount), 0) FROM classed) AS share_pct
FROM parts GROUP BY bucket
