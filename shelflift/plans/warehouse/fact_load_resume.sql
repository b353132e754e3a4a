-- Monthly totals of 2024, loaded by a run that stopped in July and one that went on.
WITH bought AS (SELECT DISTINCT * FROM purchases)
SELECT m::INTEGER AS month, if(m < 7, 1, 2) AS finished_in_run,
       count(transaction_id) AS txn_count, count(*) FILTER (ad_exposed) AS exposed_count,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_revenue
FROM range(1, 13) r(m)
LEFT JOIN bought ON year(transaction_date) = 2024 AND month(transaction_date) = m
GROUP BY m
