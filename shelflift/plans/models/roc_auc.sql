-- The AUC of five single signals, from the sum of the positives' mid-ranks.
WITH bought AS (SELECT DISTINCT * FROM purchases),
signals AS (
    SELECT ad_exposed, epoch_us(transaction_date)::DECIMAL(22, 2) AS transaction_date, quantity,
           unit_price, discount_pct, total_amount
    FROM bought
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY score_name ORDER BY score)
              + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS mid_rank
    FROM signals UNPIVOT (score FOR score_name IN (COLUMNS(* EXCLUDE (ad_exposed))))
)
SELECT score_name, count(*) FILTER (ad_exposed) AS positives,
       count(*) FILTER (NOT ad_exposed) AS negatives, count(DISTINCT score) AS distinct_scores,
       (sum(mid_rank) FILTER (ad_exposed) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM unnest(['transaction_date', 'quantity', 'unit_price', 'discount_pct', 'total_amount'])
    names(score_name)
LEFT JOIN ranked USING (score_name)
GROUP BY score_name
