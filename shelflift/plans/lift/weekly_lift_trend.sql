-- Weekly and cumulative order value lift.
WITH bought AS (SELECT DISTINCT * FROM purchases),
taken AS (
    SELECT date_trunc('week', transaction_date)::DATE AS week_start, ad_exposed, total_amount,
           avg(total_amount) FILTER (ad_exposed) OVER so_far AS exposed_so_far,
           avg(total_amount) FILTER (NOT ad_exposed) OVER so_far AS organic_so_far
    FROM bought WHERE transaction_date IS NOT NULL AND total_amount IS NOT NULL
    WINDOW so_far AS (ORDER BY date_trunc('week', transaction_date))
)
SELECT week_start, count(*) FILTER (ad_exposed) AS exposed_count,
       count(*) FILTER (NOT ad_exposed) AS organic_count,
       avg(total_amount) FILTER (ad_exposed) AS exposed_aov,
       avg(total_amount) FILTER (NOT ad_exposed) AS organic_aov,
       100 * (exposed_aov - organic_aov) / nullif(organic_aov, 0) AS lift_pct,
       max(100 * (exposed_so_far - organic_so_far) / nullif(organic_so_far, 0))
           AS cumulative_lift_pct
FROM taken GROUP BY week_start
