-- Margin, on-target and halo revenue of each campaign.
WITH bought AS (SELECT DISTINCT * FROM purchases)
SELECT campaign_id, coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue,
       coalesce(sum(total_amount) FILTER (category = target_category), 0)::DECIMAL(22, 2)
           AS on_target_revenue,
       (revenue - on_target_revenue)::DECIMAL(22, 2) AS halo_revenue,
       coalesce(sum(total_amount * margin_pct), 0)::DECIMAL(28, 4) AS gross_margin,
       gross_margin::DOUBLE / nullif(budget_usd, 0) AS margin_per_dollar,
       revenue::DOUBLE * cpm / nullif(budget_usd, 0) AS revenue_per_mille
FROM bought JOIN campaigns USING (campaign_id) LEFT JOIN products USING (product_id)
WHERE ad_exposed GROUP BY campaign_id, budget_usd, cpm
