-- Input, repeated, quarantined and stored rows of each warehouse table.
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
counts(table_name, input_rows, distinct_rows, row_count) AS (
    SELECT 'dim_date', 366, 366, 366
    UNION ALL
    SELECT 'dim_customer', count(*), count(*), (SELECT count(*) FROM dim_customer) FROM customers
    UNION ALL
    SELECT 'dim_product', count(*), count(*), (SELECT count(*) FROM dim_product) FROM products
    UNION ALL
    SELECT 'dim_campaign', count(*), count(*), (SELECT count(*) FROM dim_campaign) FROM campaigns
    UNION ALL
    SELECT 'fact_transactions', count(*), (SELECT count(*) FROM bought), (SELECT count(*) FROM loaded)
    FROM purchases
)
SELECT table_name, input_rows, input_rows - distinct_rows AS repeated_rows,
       distinct_rows - row_count AS quarantined_rows, row_count
FROM counts
