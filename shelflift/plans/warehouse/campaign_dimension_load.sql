-- The campaigns whose text fits, numbered by id.
WITH dim_campaign AS (
    SELECT row_number() OVER (ORDER BY campaign_id) AS campaign_sk, * FROM campaigns
    WHERE length(campaign_id) <= 10
      AND (length(campaign_name) > 255 OR length(channel) > 50 OR length(target_category) > 50
           OR length(target_audience) > 50) IS NOT TRUE
)
SELECT * FROM dim_campaign
