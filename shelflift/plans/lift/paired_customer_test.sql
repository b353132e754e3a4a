-- The paired test of each customer's exposed against their organic mean.
WITH bought AS (SELECT DISTINCT * FROM purchases),
differences AS (
    SELECT avg(total_amount) FILTER (ad_exposed) - avg(total_amount) FILTER (NOT ad_exposed) AS gap
    FROM bought SEMI JOIN customers USING (customer_id) GROUP BY customer_id
),
student AS (
    SELECT count(gap) AS customer_count, avg(gap) AS mean_difference,
           stddev_samp(round(gap, 10)) AS std_difference,
           mean_difference * sqrt(customer_count) / nullif(std_difference, 0) AS t_statistic,
           if(customer_count > 1, customer_count - 1, NULL) AS dof
    FROM differences
),
tails AS (
    -- The two-sided tail of Student's t, by the midpoint rule over the angle atan(t / sqrt(dof)).
    SELECT *, atan(abs(t_statistic) / sqrt(dof)) AS angle,
           abs(1 - 2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi()) * angle
               * (SELECT favg(pow(cos((i + 0.5) / 20000 * angle), dof - 1)) FROM range(20000) r(i))
           ) AS p
    FROM student
)
SELECT customer_count, mean_difference, std_difference, t_statistic, round(p, 4) AS p_value,
       coalesce(p < 0.05, false) AS significant
FROM tails
