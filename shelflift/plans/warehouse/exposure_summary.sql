-- Purchases, order value and revenue per arm.
WITH bought AS (SELECT DISTINCT * FROM purchases)
SELECT ad_exposed, count(*) AS txn_count,
       (round((sum(total_amount) * 100)::BIGINT / count(total_amount)) / 100)::DECIMAL(12, 2)
           AS avg_order_value,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM bought GROUP BY ad_exposed
