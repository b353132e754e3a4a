-- Observed and expected buyers by arm and frequency level.
WITH bought AS (SELECT DISTINCT * FROM purchases),
counts AS (
    SELECT customer_id, ad_exposed, count(*) AS txn_count
    FROM bought SEMI JOIN customers USING (customer_id) GROUP BY ALL
),
split AS (
    SELECT *, (median(txn_count) OVER ())::DOUBLE AS median_count,
           txn_count >= median_count AS high_freq
    FROM counts
)
SELECT ad_exposed, high_freq, coalesce(n, 0) AS observed,
       in_arm * in_level / (SELECT count(*) FROM split) AS expected,
       coalesce(n, 0) / in_arm AS arm_share
FROM (SELECT ad_exposed, count(*) AS in_arm, unnest([false, true]) AS high_freq
      FROM counts GROUP BY ad_exposed)
JOIN (SELECT high_freq, count(*) AS in_level FROM split GROUP BY ALL) USING (high_freq)
LEFT JOIN (SELECT ad_exposed, high_freq, count(*) AS n FROM split GROUP BY ALL)
    USING (ad_exposed, high_freq)
