-- The purchases whose customer is known only from the feed.
WITH bought AS (SELECT DISTINCT * FROM purchases),
profiles AS (
    SELECT *, min(received_at) OVER (PARTITION BY customer_id) AS known_since FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivery_id DESC) = 1
)
SELECT transaction_id, customer_id, ad_exposed, total_amount, loyalty_tier, region, known_since,
       (known_since::DATE - transaction_date::DATE)::INTEGER AS wait_days
FROM bought JOIN profiles USING (customer_id) ANTI JOIN customers USING (customer_id)
