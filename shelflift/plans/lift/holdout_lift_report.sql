-- Each campaign's treated members against its holdout, with Welch's test of their revenue.
WITH bought AS (SELECT DISTINCT * FROM purchases),
members AS (
    SELECT customer_id, campaign_id, min(impression_time) AS started,
           bool_and(NOT held_out) AS treated, bool_and(held_out) AS control
    FROM ad_impressions SEMI JOIN customers USING (customer_id)
    WHERE impression_time IS NOT NULL
    GROUP BY ALL
),
outcomes AS (
    SELECT m.*, (count(transaction_id) > 0)::INTEGER AS buys, coalesce(sum(total_amount), 0) AS revenue
    FROM members m LEFT JOIN bought p ON p.customer_id = m.customer_id
         AND transaction_date BETWEEN started AND started + INTERVAL 720 HOUR
    GROUP BY ALL
),
arms AS (
    SELECT campaign_id, budget_usd,
           count(*) FILTER (treated) AS treated_count, count(*) FILTER (control) AS control_count,
           count(*) FILTER (NOT treated AND NOT control) AS mixed_count,
           avg(buys) FILTER (treated) AS treated_rate, avg(buys) FILTER (control) AS control_rate,
           avg(revenue) FILTER (treated) AS treated_revenue,
           avg(revenue) FILTER (control) AS control_revenue,
           var_samp(revenue) FILTER (treated) / count(*) FILTER (treated) AS a,
           var_samp(revenue) FILTER (control) / count(*) FILTER (control) AS b
    FROM outcomes JOIN campaigns USING (campaign_id)
    GROUP BY ALL
),
welch AS (
    SELECT *, (treated_revenue - control_revenue) / sqrt(nullif(a + b, 0)) AS t_statistic,
           nullif(a + b, 0) ** 2 / (a * a / (treated_count - 1) + b * b / (control_count - 1)) AS dof
    FROM arms
),
tails AS (
    -- The two-sided tail of Student's t, by the midpoint rule over the angle atan(t / sqrt(dof)).
    SELECT *, atan(abs(t_statistic) / sqrt(dof)) AS angle,
           abs(1 - 2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi()) * angle
               * (SELECT favg(pow(cos((i + 0.5) / 20000 * angle), dof - 1)) FROM range(20000) r(i))
           ) AS p
    FROM welch
)
SELECT campaign_id, treated_count, control_count, mixed_count, treated_rate, control_rate,
       100 * (treated_rate - control_rate) / nullif(control_rate, 0) AS rate_lift_pct,
       treated_revenue, control_revenue,
       (treated_revenue - control_revenue) * treated_count AS incremental_revenue,
       incremental_revenue / nullif(budget_usd, 0) AS incremental_roas,
       round(p, 4) AS p_value, coalesce(p < 0.05, false) AS significant
FROM tails
