-- The customer dimension after the feed, and what happened to each row.
WITH dim_customer AS (
    SELECT row_number() OVER (ORDER BY customer_id) AS customer_sk, * FROM customers
    WHERE length(customer_id) <= 10
      AND (length(gender) > 10 OR length(loyalty_tier) > 20 OR length(region) > 100) IS NOT TRUE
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
different AS (SELECT * FROM profiles EXCEPT SELECT * EXCLUDE (customer_sk) FROM dim_customer)
SELECT *, 'inserted' AS change FROM new_customers
UNION ALL
SELECT customer_sk, different.*, 'updated' FROM different JOIN dim_customer USING (customer_id)
UNION ALL
SELECT *, 'unchanged' FROM dim_customer ANTI JOIN different USING (customer_id)
