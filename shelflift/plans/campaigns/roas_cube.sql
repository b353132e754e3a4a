-- Budget, revenue and buyers by channel and category, with all subtotals.
WITH bought AS (SELECT DISTINCT * FROM purchases),
members AS (
    SELECT campaign_id, budget_usd, unnest(['both', 'channel', 'category', 'total']) AS grain,
           unnest([coalesce(c.channel, 'None'), coalesce(c.channel, 'None'), 'ALL', 'ALL']) AS channel,
           unnest([coalesce(c.target_category, 'None'), 'ALL',
                   coalesce(c.target_category, 'None'), 'ALL']) AS target_category
    FROM campaigns c
),
spent AS (
    SELECT grain, channel, target_category, count(*) AS campaign_count,
           coalesce(sum(budget_usd), 0)::DECIMAL(22, 2) AS budget
    FROM members GROUP BY ALL
),
earned AS (
    SELECT grain, m.channel, target_category, count(transaction_id) AS txn_count,
           coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue,
           count(DISTINCT c.customer_id) AS buyers
    FROM members m LEFT JOIN (FROM bought WHERE ad_exposed) p USING (campaign_id)
    LEFT JOIN customers c ON c.customer_id = p.customer_id
    GROUP BY ALL
)
SELECT *, revenue::DOUBLE / nullif(budget, 0) AS roas
FROM spent JOIN earned USING (grain, channel, target_category)
