-- Last-touch credit per campaign.
WITH bought AS (SELECT DISTINCT * FROM purchases),
sums AS (
    SELECT campaign_id, count(*) AS n, (coalesce(sum(total_amount), 0) * 100)::BIGINT AS cents
    FROM bought WHERE ad_exposed GROUP BY ALL
)
SELECT campaign_id, campaign_name, channel, target_category, budget_usd,
       n::DOUBLE AS attributed_transactions, cents / 100 AS attributed_revenue,
       round_even(cents / n, 0) / 100 AS avg_order_value,
       round_even(cents * 10000 / nullif(budget_usd * 100, 0)::BIGINT, 0) / 10000 AS roas,
       'last_touch' AS attribution_model
FROM sums JOIN campaigns USING (campaign_id)
WHERE campaign_name IS NOT NULL AND channel IS NOT NULL AND target_category IS NOT NULL
  AND budget_usd IS NOT NULL
