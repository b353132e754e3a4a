-- Every purchase with the attributes of its campaign.
WITH bought AS (SELECT DISTINCT * FROM purchases)
SELECT transaction_id, customer_id, total_amount, ad_exposed,
       strftime(transaction_date, '%Y%m%d')::INTEGER AS date_sk,
       c.campaign_id, campaign_name, c.channel, target_category, budget_usd
FROM bought p LEFT JOIN campaigns c ON c.campaign_id = p.campaign_id
