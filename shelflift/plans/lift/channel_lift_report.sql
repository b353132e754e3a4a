-- Each ad channel's order value over the organic one.
WITH bought AS (SELECT DISTINCT * FROM purchases),
channelled AS (
    SELECT p.* EXCLUDE (channel), coalesce(c.channel, 'organic') AS channel
    FROM bought p LEFT JOIN campaigns c USING (campaign_id)
),
totals AS (
    SELECT channel, count(*) AS txn_count,
           coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_revenue, avg(total_amount) AS avg_aov,
           count(total_amount) AS n, (sum(total_amount) * 100)::HUGEINT AS cents
    FROM channelled GROUP BY channel
)
SELECT t.* EXCLUDE (n, cents),
       round_even(10000 * (t.cents * o.n - o.cents * t.n) / nullif(o.cents * t.n, 0), 0) / 100
           AS lift_vs_organic_pct
FROM totals t LEFT JOIN totals o ON o.channel = 'organic'
