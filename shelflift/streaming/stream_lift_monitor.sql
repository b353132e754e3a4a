-- Each ad channel against organic once all purchases have arrived.
WITH bought AS (SELECT DISTINCT * FROM purchases),
channelled AS (
    SELECT p.* EXCLUDE (channel), coalesce(c.channel, 'organic') AS channel
    FROM bought p LEFT JOIN campaigns c USING (campaign_id)
),
samples AS (
    SELECT channel, count(*) AS n, avg(total_amount) AS mean, var_samp(total_amount) AS variance
    FROM channelled WHERE total_amount IS NOT NULL GROUP BY channel
),
arms AS (
    SELECT c.channel, c.n AS exposed_count, c.mean AS exposed_aov, c.variance AS exposed_variance,
           coalesce(o.n, 0) AS organic_count, o.mean AS organic_aov, o.variance AS organic_variance
    FROM samples c LEFT JOIN samples o ON o.channel = 'organic' WHERE c.channel <> 'organic'
),
errors AS (
    SELECT *, 100 * (exposed_aov - organic_aov) / nullif(organic_aov, 0) AS lift_pct,
           exposed_variance / exposed_count AS a, organic_variance / organic_count AS b
    FROM arms
),
welch AS (
    SELECT *, (exposed_aov - organic_aov) / sqrt(nullif(a + b, 0)) AS t_statistic,
           nullif(a + b, 0) ** 2 / (a * a / (exposed_count - 1) + b * b / (organic_count - 1)) AS dof
    FROM errors
),
tails AS (
    -- The two-sided tail of Student's t, by the midpoint rule over the angle atan(t / sqrt(dof)).
    SELECT *, atan(abs(t_statistic) / sqrt(dof)) AS angle,
           abs(1 - 2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi()) * angle
               * (SELECT favg(pow(cos((i + 0.5) / 20000 * angle), dof - 1)) FROM range(20000) r(i))
           ) AS p
    FROM welch
)
SELECT channel, exposed_count AS txn_count, exposed_aov AS avg_aov, organic_count, organic_aov,
       lift_pct, t_statistic, round(p, 4) AS p_value
FROM tails
