-- The examples with their features, tier and category as text.
WITH bought AS (SELECT DISTINCT * FROM purchases),
examples AS (
    SELECT transaction_id, total_amount, age, coalesce(loyalty_tier, 'None') AS loyalty_tier,
           email_opt_in::INTEGER AS email_opt_in_int,
           (isodow(transaction_date) - 1)::INTEGER AS day_of_week,
           quarter(transaction_date)::INTEGER AS quarter,
           (isodow(transaction_date) >= 6)::INTEGER AS is_weekend_int,
           month(transaction_date)::INTEGER AS month, coalesce(category, 'None') AS product_category,
           base_price::DOUBLE AS base_price, discount_pct::DOUBLE AS discount_pct, quantity,
           ad_exposed::INTEGER AS label
    FROM bought JOIN customers USING (customer_id) JOIN products USING (product_id)
    WHERE year(transaction_date) = 2024 AND age IS NOT NULL AND email_opt_in IS NOT NULL
      AND base_price IS NOT NULL AND discount_pct IS NOT NULL AND quantity IS NOT NULL
)
SELECT * FROM examples
