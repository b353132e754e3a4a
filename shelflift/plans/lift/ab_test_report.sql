-- Welch's test of order value and the chi-square test of purchase frequency.
WITH bought AS (SELECT DISTINCT * FROM purchases),
arms AS (
    SELECT count(total_amount) FILTER (ad_exposed) AS exposed_count,
           count(total_amount) FILTER (NOT ad_exposed) AS organic_count,
           avg(total_amount) FILTER (ad_exposed) AS exposed_aov,
           avg(total_amount) FILTER (NOT ad_exposed) AS organic_aov,
           var_samp(total_amount) FILTER (ad_exposed) AS exposed_variance,
           var_samp(total_amount) FILTER (NOT ad_exposed) AS organic_variance
    FROM bought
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
counts AS (
    SELECT customer_id, ad_exposed, count(*) AS txn_count
    FROM bought SEMI JOIN customers USING (customer_id) GROUP BY ALL
),
split AS (
    SELECT *, (median(txn_count) OVER ())::DOUBLE AS median_count,
           txn_count >= median_count AS high_freq
    FROM counts
),
units AS (
    SELECT 'frequency' AS name, ad_exposed AS x, high_freq AS y FROM split
),
grid AS (
    SELECT name, x, y, coalesce(observed, 0) AS observed, in_row * in_column / total AS expected
    FROM (SELECT name, count(*) AS total FROM units GROUP BY ALL)
    JOIN (SELECT name, x, count(*) AS in_row FROM units GROUP BY ALL) USING (name)
    JOIN (SELECT name, y, count(*) AS in_column FROM units GROUP BY ALL) USING (name)
    LEFT JOIN (SELECT name, x, y, count(*) AS observed FROM units GROUP BY ALL) USING (name, x, y)
),
pearson AS (
    SELECT name, coalesce(sum(observed), 0)::BIGINT AS total,
           if(count(x) = 0, 0, (count(DISTINCT x) - 1) * (count(DISTINCT y) - 1)) AS dof,
           CASE dof WHEN 0 THEN 0
                    WHEN 1 THEN sum(greatest(abs(observed - expected) - 0.5, 0) ** 2 / expected)
                    ELSE sum((observed - expected) ** 2 / expected) END AS chi2
    FROM unnest(['frequency']) names(name) LEFT JOIN grid USING (name)
    GROUP BY name
),
chi_square AS (
    -- The upper tail, by the power series of the incomplete gamma function.
    SELECT *, abs(1 - coalesce((
        SELECT fsum(exp((dof / 2 + k) * ln(nullif(chi2, 0) / 2) - chi2 / 2 - lgamma(dof / 2 + k + 1)))
        FROM range(chi2::BIGINT + 200) r(k)), 0)) AS p
    FROM pearson
),
tests(test, metric, statistic, p) AS (
    SELECT 'Welch t-test (AOV)', 'Avg Order Value', t_statistic, p FROM tails
    UNION ALL
    SELECT 'Chi-square (purchase frequency)', 'Txns per Customer', chi2, p FROM chi_square
),
hundredths(metric, ad_exposed, value) AS (
    SELECT 'Avg Order Value', ad_exposed, (total_amount * 100)::BIGINT FROM bought
    UNION ALL
    SELECT 'Txns per Customer', ad_exposed, txn_count * 100 FROM counts
),
sums AS (
    SELECT metric, sum(value) FILTER (ad_exposed) AS s1, count(value) FILTER (ad_exposed) AS n1,
           sum(value) FILTER (NOT ad_exposed) AS s0, count(value) FILTER (NOT ad_exposed) AS n0
    FROM hundredths GROUP BY ALL
)
SELECT test, metric, round_even(s1 / n1, 0) / 100 AS exposed_value,
       round_even(s0 / n0, 0) / 100 AS organic_value,
       round_even(10000 * (s1 * n0 - s0 * n1) / nullif(s0 * n1, 0), 0) / 100 AS lift_pct,
       round_even(statistic, 4) AS statistic, round_even(p, 4) AS p_value,
       coalesce(p < 0.05, false) AS significant
FROM tests LEFT JOIN sums USING (metric)
