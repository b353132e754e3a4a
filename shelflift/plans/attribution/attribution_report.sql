-- Last-touch and linear credit per campaign.
WITH bought AS (SELECT DISTINCT * FROM purchases),
touches AS (
    SELECT * FROM bought SEMI JOIN campaigns USING (campaign_id) WHERE ad_exposed
),
seen AS (
    SELECT customer_id, count(DISTINCT campaign_id) AS n
    FROM touches SEMI JOIN customers USING (customer_id) GROUP BY ALL
),
credits AS (
    SELECT 'last_touch' AS attribution_model, campaign_id, total_amount, 1 AS n FROM touches
    UNION ALL
    SELECT 'linear_mta', campaign_id, total_amount, n FROM touches JOIN seen USING (customer_id)
),
sums AS (
    SELECT attribution_model, campaign_id,
           round_even(round(fsum(10 / n), 6), 0) AS tenths,
           round_even(round(fsum((coalesce(total_amount, 0) * 100)::BIGINT / n), 6), 0) AS cents
    FROM credits GROUP BY ALL
),
report AS (
    SELECT campaign_id, campaign_name, channel, target_category, budget_usd,
           tenths / 10 AS attributed_transactions, cents / 100 AS attributed_revenue,
           round_even(cents * 10 / nullif(tenths, 0), 0) / 100 AS avg_order_value,
           round_even(cents * 10000 / nullif(budget_usd * 100, 0)::BIGINT, 0) / 10000 AS roas,
           attribution_model
    FROM sums JOIN campaigns USING (campaign_id)
    WHERE campaign_name IS NOT NULL AND channel IS NOT NULL AND target_category IS NOT NULL
      AND budget_usd IS NOT NULL
)
SELECT * FROM report
