-- Mean purchases per buyer in each arm, and the lift.
WITH bought AS (SELECT DISTINCT * FROM purchases),
counts AS (
    SELECT customer_id, ad_exposed, count(*) AS txn_count
    FROM bought SEMI JOIN customers USING (customer_id) GROUP BY ALL
)
SELECT count(*) FILTER (ad_exposed) AS exposed_customers,
       count(*) FILTER (NOT ad_exposed) AS organic_customers,
       avg(txn_count) FILTER (ad_exposed) AS exposed_frequency,
       avg(txn_count) FILTER (NOT ad_exposed) AS organic_frequency,
       100 * (exposed_frequency - organic_frequency) / organic_frequency AS lift_pct
FROM counts
