-- The dashboard's rows as they come back from CSV, where empty text is null.
WITH bought AS (SELECT DISTINCT * FROM purchases)
SELECT nullif(transaction_id, '') AS transaction_id, nullif(customer_id, '') AS customer_id,
       total_amount, ad_exposed, strftime(transaction_date, '%Y%m%d')::INTEGER AS date_sk,
       nullif(c.campaign_id, '') AS campaign_id, nullif(campaign_name, '') AS campaign_name,
       nullif(c.channel, '') AS channel, nullif(target_category, '') AS target_category, budget_usd
FROM bought p LEFT JOIN campaigns c ON c.campaign_id = p.campaign_id
