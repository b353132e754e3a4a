-- Every purchase with every campaign running on its day.
WITH bought AS (SELECT DISTINCT * FROM purchases)
SELECT transaction_id, c.campaign_id,
       (transaction_date::DATE - start_date + 1)::INTEGER AS flight_day,
       p.campaign_id IS NOT DISTINCT FROM c.campaign_id AS is_tagged
FROM bought p JOIN campaigns c ON transaction_date::DATE BETWEEN start_date AND end_date
