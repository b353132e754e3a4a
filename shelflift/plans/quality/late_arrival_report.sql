-- The lag of each delivery day's purchases.
WITH lags AS (
    SELECT received_at::DATE AS received_date, transaction_date::DATE AS day,
           received_at::DATE - transaction_date::DATE AS lag
    FROM purchase_feed
)
SELECT received_date, count(*) AS deliveries, count(*) FILTER (day IS NULL) AS undated,
       count(*) FILTER (lag < 0) AS early, count(*) FILTER (lag > 1) AS late,
       count(DISTINCT day) FILTER (lag > 1) AS restated_days,
       median(lag)::DOUBLE AS median_lag_days, max(lag)::INTEGER AS max_lag_days
FROM lags GROUP BY received_date
