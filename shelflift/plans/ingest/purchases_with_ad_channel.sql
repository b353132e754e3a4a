-- Every purchase with its ad channel.
WITH bought AS (SELECT DISTINCT * FROM purchases),
channelled AS (
    SELECT p.* EXCLUDE (channel), coalesce(c.channel, 'organic') AS channel
    FROM bought p LEFT JOIN campaigns c USING (campaign_id)
)
SELECT transaction_id, customer_id, total_amount, ad_exposed, quantity, discount_pct, channel
FROM channelled
