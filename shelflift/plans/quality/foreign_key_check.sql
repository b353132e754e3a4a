-- Purchases that point to something that does not exist.
WITH bought AS (SELECT DISTINCT * FROM purchases)
SELECT transaction_id, 'date' AS dimension, strftime(transaction_date, '%Y%m%d') AS missing_value,
       total_amount
FROM bought WHERE year(transaction_date) <> 2024
UNION ALL
SELECT transaction_id, 'customer', customer_id, total_amount
FROM bought ANTI JOIN customers USING (customer_id) WHERE customer_id IS NOT NULL
UNION ALL
SELECT transaction_id, 'product', product_id, total_amount
FROM bought ANTI JOIN products USING (product_id) WHERE product_id IS NOT NULL
UNION ALL
SELECT transaction_id, 'campaign', campaign_id, total_amount
FROM bought ANTI JOIN campaigns USING (campaign_id) WHERE campaign_id IS NOT NULL
