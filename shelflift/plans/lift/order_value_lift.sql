-- Mean order value of each arm, and the lift.
WITH bought AS (SELECT DISTINCT * FROM purchases)
SELECT count(total_amount) FILTER (ad_exposed) AS exposed_count,
       count(total_amount) FILTER (NOT ad_exposed) AS organic_count,
       avg(total_amount) FILTER (ad_exposed) AS exposed_aov,
       avg(total_amount) FILTER (NOT ad_exposed) AS organic_aov,
       100 * (exposed_aov - organic_aov) / nullif(organic_aov, 0) AS lift_pct
FROM bought
