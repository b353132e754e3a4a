-- Each purchase's last touch within 30 days.
WITH bought AS (SELECT DISTINCT * FROM purchases),
steps AS (
    SELECT * FROM bought SEMI JOIN customers USING (customer_id) WHERE transaction_date IS NOT NULL
),
touches AS (
    SELECT * FROM steps SEMI JOIN campaigns USING (campaign_id) WHERE ad_exposed
),
moments AS (
    SELECT customer_id, transaction_date, max(transaction_id) AS transaction_id
    FROM touches GROUP BY ALL
),
linked AS (
    SELECT s.*, CASE WHEN s.transaction_id IN (SELECT transaction_id FROM touches)
                         THEN s.transaction_id
                     WHEN m.transaction_date >= s.transaction_date - INTERVAL 30 DAY
                         THEN m.transaction_id END AS touch_id
    FROM steps s ASOF LEFT JOIN moments m
        ON m.customer_id = s.customer_id AND m.transaction_date <= s.transaction_date
)
SELECT l.transaction_id, l.total_amount, touch_id, t.campaign_id,
       (epoch_us(l.transaction_date) - epoch_us(t.transaction_date)) // 60000000 AS minutes_since
FROM linked l LEFT JOIN touches t ON t.transaction_id = l.touch_id
