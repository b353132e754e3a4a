-- The customers whose text fits, numbered by id.
WITH dim_customer AS (
    SELECT row_number() OVER (ORDER BY customer_id) AS customer_sk, * FROM customers
    WHERE length(customer_id) <= 10
      AND (length(gender) > 10 OR length(loyalty_tier) > 20 OR length(region) > 100) IS NOT TRUE
)
SELECT * FROM dim_customer
