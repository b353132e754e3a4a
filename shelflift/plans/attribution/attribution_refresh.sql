-- Attribution recomputed in full before and after the feed.
WITH bought AS (SELECT DISTINCT * FROM purchases),
valid AS (
    SELECT delivery_id, transaction_id, customer_id, product_id, transaction_date,
           quantity::INTEGER AS quantity,
           round(unit_price, 2)::DECIMAL(10, 2) AS unit_price,
           round(discount_pct, 2)::DECIMAL(5, 2) AS discount_pct,
           round(total_amount, 2)::DECIMAL(12, 2) AS total_amount,
           channel, campaign_id, ad_exposed
    FROM purchase_feed
    WHERE length(transaction_id) <= 15 AND ad_exposed IS NOT NULL AND year(transaction_date) = 2024
      AND coalesce(length(channel), 0) <= 20
      AND coalesce(quantity, 0) BETWEEN -2147483648 AND 2147483647
      AND abs(coalesce(unit_price, 0)) < 99999999.995
      AND abs(coalesce(discount_pct, 0)) < 999.995
      AND abs(coalesce(total_amount, 0)) < 9999999999.995
),
newest AS (
    SELECT * EXCLUDE (delivery_id) FROM valid
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_id DESC) = 1
),
merged AS (
    SELECT * FROM newest
    UNION ALL
    SELECT * FROM bought ANTI JOIN newest USING (transaction_id)
),
states AS (SELECT false AS fed, * FROM bought UNION ALL SELECT true, * FROM merged),
credits AS (
    SELECT fed, campaign_id, total_amount,
           if(customer_id IN (SELECT customer_id FROM customers), total_amount::DOUBLE, 0)
               / count(DISTINCT campaign_id) OVER (PARTITION BY fed, customer_id) AS share
    FROM states SEMI JOIN campaigns USING (campaign_id) WHERE ad_exposed
)
SELECT campaign_id,
       coalesce(sum(total_amount) FILTER (NOT fed), 0)::DECIMAL(22, 2) AS last_touch_before,
       coalesce(sum(total_amount) FILTER (fed), 0)::DECIMAL(22, 2) AS last_touch_after,
       coalesce(fsum(share) FILTER (NOT fed), 0) AS linear_before,
       coalesce(fsum(share) FILTER (fed), 0) AS linear_after
FROM campaigns LEFT JOIN credits USING (campaign_id) GROUP BY campaign_id
