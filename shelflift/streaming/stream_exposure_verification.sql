-- Each purchase with the ads that its customer was shown in the 30 days before it.
WITH bought AS (SELECT DISTINCT * FROM purchases),
shown AS (SELECT DISTINCT * FROM ad_impressions WHERE NOT held_out),
counted AS (
    SELECT transaction_id, p.campaign_id, ad_exposed,
           p.customer_id IS NULL OR transaction_date IS NULL AS uncheckable,
           count(impression_id) AS impressions,
           count(*) FILTER (s.campaign_id = p.campaign_id) AS campaign_impressions
    FROM bought p LEFT JOIN shown s ON s.customer_id = p.customer_id
         AND transaction_date BETWEEN impression_time AND impression_time + INTERVAL 720 HOUR
    GROUP BY ALL
)
SELECT * EXCLUDE (uncheckable),
       CASE WHEN uncheckable THEN 'uncheckable'
            WHEN ad_exposed THEN if(campaign_impressions > 0, 'confirmed', 'unconfirmed')
            ELSE if(impressions > 0, 'saw_ad', 'no_ad') END AS status
FROM counted
