-- The streamed fact once all purchases have arrived.
WITH bought AS (SELECT DISTINCT * FROM purchases),
dim_customer AS (
    SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_sk FROM customers
),
dim_product AS (
    SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_sk FROM products
),
dim_campaign AS (
    SELECT campaign_id, row_number() OVER (ORDER BY campaign_id) AS campaign_sk FROM campaigns
)
SELECT transaction_id, customer_sk, product_sk, campaign_sk,
       strftime(transaction_date, '%Y%m%d')::INTEGER AS date_sk,
       quantity, unit_price, discount_pct, total_amount, p.channel, ad_exposed
FROM bought p LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_campaign USING (campaign_id)
WHERE year(transaction_date) = 2024
