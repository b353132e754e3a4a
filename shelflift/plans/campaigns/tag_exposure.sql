-- The first running campaign that targets each purchase's category.
WITH bought AS (SELECT DISTINCT * FROM purchases)
SELECT transaction_id, min(c.campaign_id) AS tagged_campaign_id,
       count(c.campaign_id) > 0 AS tagged_exposed, count(c.campaign_id) AS eligible_campaigns
FROM bought LEFT JOIN products USING (product_id)
LEFT JOIN campaigns c
    ON target_category = category AND transaction_date::DATE BETWEEN start_date AND end_date
GROUP BY transaction_id
