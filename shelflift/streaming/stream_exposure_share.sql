-- The exposed share per sliding week and sales channel once all purchases have arrived.
WITH bought AS (SELECT DISTINCT * FROM purchases),
spread AS (
    SELECT transaction_date::DATE - unnest(range(7))::INTEGER AS period_start,
           coalesce(channel, 'None') AS channel, ad_exposed
    FROM bought WHERE transaction_date IS NOT NULL
)
SELECT period_start, channel, count(*) AS txn_count, count(*) FILTER (ad_exposed) AS exposed_count,
       avg(ad_exposed::INTEGER) AS exposed_share
FROM spread GROUP BY ALL
