-- Purchases whose flag, campaign and date contradict each other.
WITH bought AS (SELECT DISTINCT * FROM purchases)
SELECT transaction_id,
       CASE WHEN ad_exposed AND p.campaign_id IS NULL THEN 'flag_without_campaign'
            WHEN NOT ad_exposed AND p.campaign_id IS NOT NULL THEN 'campaign_without_flag'
            WHEN p.campaign_id IS NOT NULL AND c.campaign_id IS NULL THEN 'unknown_campaign'
            WHEN transaction_date::DATE < start_date THEN 'before_flight'
            WHEN transaction_date::DATE > end_date THEN 'after_flight' END AS issue,
       p.campaign_id, ad_exposed, total_amount
FROM bought p LEFT JOIN campaigns c ON c.campaign_id = p.campaign_id
WHERE issue IS NOT NULL
