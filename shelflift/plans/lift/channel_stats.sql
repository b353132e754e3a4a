-- Purchases, revenue and order value per ad channel.
WITH bought AS (SELECT DISTINCT * FROM purchases),
channelled AS (
    SELECT p.* EXCLUDE (channel), coalesce(c.channel, 'organic') AS channel
    FROM bought p LEFT JOIN campaigns c USING (campaign_id)
)
SELECT channel, count(*) AS txn_count,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_revenue, avg(total_amount) AS avg_aov
FROM channelled GROUP BY channel
