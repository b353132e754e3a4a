-- The fact after a full load.
WITH bought AS (SELECT DISTINCT * FROM purchases),
dim_customer AS (
    SELECT row_number() OVER (ORDER BY customer_id) AS customer_sk, * FROM customers
    WHERE length(customer_id) <= 10
      AND (length(gender) > 10 OR length(loyalty_tier) > 20 OR length(region) > 100) IS NOT TRUE
),
dim_product AS (
    SELECT row_number() OVER (ORDER BY product_id) AS product_sk, * FROM products
    WHERE length(product_id) <= 10
      AND (length(product_name) > 255 OR length(category) > 50 OR length(brand) > 255) IS NOT TRUE
),
dim_campaign AS (
    SELECT row_number() OVER (ORDER BY campaign_id) AS campaign_sk, * FROM campaigns
    WHERE length(campaign_id) <= 10
      AND (length(campaign_name) > 255 OR length(channel) > 50 OR length(target_category) > 50
           OR length(target_audience) > 50) IS NOT TRUE
),
loaded AS (
    SELECT row_number() OVER (ORDER BY transaction_id) AS transaction_sk, * FROM bought
    WHERE year(transaction_date) = 2024 AND length(transaction_id) <= 15
      AND coalesce(length(channel), 0) <= 20
)
SELECT transaction_sk, transaction_id, customer_sk, product_sk, campaign_sk,
       strftime(transaction_date, '%Y%m%d')::INTEGER AS date_sk,
       quantity, unit_price, discount_pct, total_amount, p.channel, ad_exposed
FROM loaded p LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_campaign USING (campaign_id)
