-- The stored purchases followed by the first valid delivery of each new one.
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
fact AS (
    SELECT NULL::BIGINT AS delivery_id, * FROM bought
    UNION ALL
    SELECT * FROM valid ANTI JOIN bought USING (transaction_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_id) = 1
)
SELECT row_number() OVER (ORDER BY delivery_id IS NOT NULL, transaction_id) AS transaction_sk,
       transaction_id, delivery_id, strftime(transaction_date, '%Y%m%d')::INTEGER AS date_sk,
       quantity, total_amount, ad_exposed
FROM fact
