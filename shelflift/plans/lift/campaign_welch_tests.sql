-- Each campaign against the organic purchases of its flight, with q-values.
WITH bought AS (SELECT DISTINCT * FROM purchases),
compared AS (
    SELECT c.campaign_id, ad_exposed, total_amount
    FROM campaigns c JOIN bought p ON transaction_date::DATE BETWEEN start_date AND end_date
    WHERE NOT ad_exposed OR p.campaign_id = c.campaign_id
),
arms AS (
    SELECT campaign_id,
           count(total_amount) FILTER (ad_exposed) AS exposed_count,
           count(total_amount) FILTER (NOT ad_exposed) AS organic_count,
           avg(total_amount) FILTER (ad_exposed) AS exposed_aov,
           avg(total_amount) FILTER (NOT ad_exposed) AS organic_aov,
           var_samp(total_amount) FILTER (ad_exposed) AS exposed_variance,
           var_samp(total_amount) FILTER (NOT ad_exposed) AS organic_variance
    FROM compared GROUP BY ALL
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
),
scaled AS (
    SELECT *, p * count(*) OVER () / row_number() OVER (ORDER BY p) AS scaled_p
    FROM tails WHERE t_statistic IS NOT NULL
)
SELECT campaign_id, exposed_count, organic_count, exposed_aov, organic_aov, t_statistic, dof,
       round(p, 4) AS p_value, round(min(scaled_p) OVER larger, 4) AS q_value,
       min(scaled_p) OVER larger < 0.05 AS significant
FROM scaled WINDOW larger AS (ORDER BY p DESC)
