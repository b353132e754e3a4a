-- Each campaign's difference in differences against the other categories.
WITH bought AS (SELECT DISTINCT * FROM purchases),
flights AS (
    SELECT campaign_id, target_category, start_date, end_date,
           start_date - (end_date - start_date + 1)::INTEGER AS before_start
    FROM campaigns
    WHERE target_category IS NOT NULL AND start_date <= end_date
      AND year(before_start) = 2024 AND year(end_date) = 2024
),
sales AS (
    SELECT f.campaign_id, category = target_category AS target,
           transaction_date::DATE >= start_date AS during, total_amount
    FROM flights f LEFT JOIN (FROM bought JOIN products USING (product_id))
        ON transaction_date::DATE BETWEEN before_start AND end_date
),
sums AS (
    SELECT campaign_id,
           coalesce(sum(total_amount) FILTER (target AND NOT during), 0)::DECIMAL(22, 2)
               AS target_before,
           coalesce(sum(total_amount) FILTER (target AND during), 0)::DECIMAL(22, 2)
               AS target_during,
           coalesce(sum(total_amount) FILTER (NOT target AND NOT during), 0)::DECIMAL(22, 2)
               AS control_before,
           coalesce(sum(total_amount) FILTER (NOT target AND during), 0)::DECIMAL(22, 2)
               AS control_during
    FROM sales GROUP BY campaign_id
)
SELECT *, target_before::DOUBLE * control_during / nullif(control_before, 0) AS expected_revenue,
       target_during - expected_revenue AS incremental_revenue,
       100 * incremental_revenue / nullif(expected_revenue, 0) AS lift_pct
FROM sums
