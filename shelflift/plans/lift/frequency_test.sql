-- The chi-square test of arm against frequency level.
WITH bought AS (SELECT DISTINCT * FROM purchases),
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
)
SELECT total AS pair_count, dof, chi2, p AS p_value, p < 0.05 AS significant FROM chi_square
