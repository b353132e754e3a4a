-- Each purchase's business ids and the surrogate keys behind them.
SELECT transaction_id, customer_id, product_id, campaign_id, customer_sk, product_sk, campaign_sk
FROM (SELECT DISTINCT * FROM purchases)
LEFT JOIN (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_sk
           FROM customers) USING (customer_id)
LEFT JOIN (SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_sk
           FROM products) USING (product_id)
LEFT JOIN (SELECT campaign_id, row_number() OVER (ORDER BY campaign_id) AS campaign_sk
           FROM campaigns) USING (campaign_id)
