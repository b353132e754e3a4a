-- The quality of predicting each purchase by its day's majority.
WITH bought AS (SELECT DISTINCT * FROM purchases),
predictions AS (
    SELECT ad_exposed AS actual,
           avg(ad_exposed::INTEGER) OVER (PARTITION BY transaction_date::DATE) > 0.5 AS predicted
    FROM bought WHERE transaction_date IS NOT NULL
),
classes AS (
    SELECT row_name, coalesce(avg((actual = flag)::INTEGER) FILTER (predicted = flag), 0) AS p,
           coalesce(avg((predicted = flag)::INTEGER) FILTER (actual = flag), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1, count(*) FILTER (actual = flag) AS support
    FROM (VALUES ('organic', false), ('ad_exposed', true)) names(row_name, flag)
    LEFT JOIN predictions ON flag IN (actual, predicted)
    GROUP BY row_name
)
SELECT row_name, p AS "precision", r AS recall, f1, support FROM classes
UNION ALL
SELECT 'accuracy', hits, hits, hits, n
FROM (SELECT coalesce(avg((actual = predicted)::INTEGER), 0) AS hits, count(*) AS n FROM predictions)
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum(p * support) / greatest(sum(support), 1),
       sum(r * support) / greatest(sum(support), 1), sum(f1 * support) / greatest(sum(support), 1),
       sum(support)::BIGINT
FROM classes
