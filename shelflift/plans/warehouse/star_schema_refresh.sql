-- The fact after a full load and both feeds, and what the feeds did to each row.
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
),
profiles AS (
    SELECT * EXCLUDE (delivery_id, received_at) FROM customer_feed
    WHERE length(customer_id) <= 10
      AND (length(gender) > 10 OR length(loyalty_tier) > 20 OR length(region) > 100) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivery_id DESC) = 1
),
new_customers AS (
    SELECT (SELECT count(*) FROM dim_customer) + row_number() OVER (ORDER BY customer_id)
               AS customer_sk, *
    FROM profiles ANTI JOIN dim_customer USING (customer_id)
),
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
all_customers AS (FROM dim_customer UNION ALL FROM new_customers),
fact AS (
    SELECT transaction_sk, transaction_id, customer_sk, product_sk, campaign_sk,
           strftime(transaction_date, '%Y%m%d')::INTEGER AS date_sk,
           quantity, unit_price, discount_pct, total_amount, p.channel, ad_exposed
    FROM loaded p LEFT JOIN dim_customer USING (customer_id)
    LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_campaign USING (campaign_id)
),
delivered AS (
    SELECT transaction_id, customer_sk, product_sk, campaign_sk,
           strftime(transaction_date, '%Y%m%d')::INTEGER AS date_sk,
           quantity, unit_price, discount_pct, total_amount, p.channel, ad_exposed
    FROM newest p LEFT JOIN all_customers USING (customer_id)
    LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_campaign USING (campaign_id)
),
merged AS (
    SELECT fact.* REPLACE (all_customers.customer_sk AS customer_sk)
    FROM fact JOIN loaded USING (transaction_id) LEFT JOIN all_customers USING (customer_id)
    ANTI JOIN delivered USING (transaction_id)
    UNION ALL
    SELECT transaction_sk, delivered.* FROM delivered JOIN fact USING (transaction_id)
    UNION ALL
    SELECT (SELECT count(*) FROM fact) + row_number() OVER (ORDER BY transaction_id), *
    FROM delivered ANTI JOIN fact USING (transaction_id)
)
SELECT *, CASE WHEN transaction_id NOT IN (SELECT transaction_id FROM fact) THEN 'inserted'
               WHEN transaction_id IN (SELECT transaction_id FROM (FROM merged EXCEPT FROM fact))
                   THEN 'updated'
               ELSE 'unchanged' END AS change
FROM merged
