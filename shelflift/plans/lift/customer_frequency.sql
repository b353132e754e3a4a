-- Purchases per customer and arm, split at the pooled median.
WITH bought AS (SELECT DISTINCT * FROM purchases),
counts AS (
    SELECT customer_id, ad_exposed, count(*) AS txn_count
    FROM bought SEMI JOIN customers USING (customer_id) GROUP BY ALL
),
split AS (
    SELECT *, (median(txn_count) OVER ())::DOUBLE AS median_count,
           txn_count >= median_count AS high_freq
    FROM counts
)
SELECT * FROM split
