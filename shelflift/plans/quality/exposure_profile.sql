-- Exposed share and order values of the raw purchases.
WITH bought AS (SELECT DISTINCT * FROM purchases)
SELECT (SELECT count(*) FROM purchases) AS raw_rows, count(*) AS txn_count,
       count(*) FILTER (ad_exposed) AS exposed_count, 100 * avg(ad_exposed::INTEGER) AS exposed_pct,
       avg(total_amount) AS overall_aov, avg(total_amount) FILTER (ad_exposed) AS exposed_aov,
       avg(total_amount) FILTER (NOT ad_exposed) AS organic_aov
FROM bought
