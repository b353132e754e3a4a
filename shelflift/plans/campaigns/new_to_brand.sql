-- Each campaign's purchases that were the customer's first of the brand.
WITH bought AS (SELECT DISTINCT * FROM purchases),
taken AS (
    SELECT *, rank() OVER (PARTITION BY customer_id, brand ORDER BY transaction_date) = 1 AS is_new
    FROM bought JOIN products USING (product_id) SEMI JOIN customers USING (customer_id)
    WHERE transaction_date IS NOT NULL AND brand IS NOT NULL
)
SELECT campaign_id, count(*) AS txn_count, count(*) FILTER (is_new) AS new_count,
       coalesce(sum(total_amount) FILTER (is_new), 0)::DECIMAL(22, 2) AS new_revenue,
       avg(is_new::INTEGER) AS new_share
FROM taken SEMI JOIN campaigns USING (campaign_id) WHERE ad_exposed GROUP BY campaign_id
