-- Business ids in more than one row, with their number of versions.
WITH versions(table_name, business_id, copies) AS (
    SELECT 'purchases', transaction_id, copies
    FROM (SELECT *, count(*) AS copies FROM purchases GROUP BY ALL)
    UNION ALL
    SELECT 'customers', customer_id, copies
    FROM (SELECT *, count(*) AS copies FROM customers GROUP BY ALL)
    UNION ALL
    SELECT 'products', product_id, copies
    FROM (SELECT *, count(*) AS copies FROM products GROUP BY ALL)
    UNION ALL
    SELECT 'campaigns', campaign_id, copies
    FROM (SELECT *, count(*) AS copies FROM campaigns GROUP BY ALL)
    UNION ALL
    SELECT 'purchase_feed', transaction_id, copies
    FROM (SELECT * EXCLUDE (delivery_id, received_at), count(*) AS copies FROM purchase_feed GROUP BY ALL)
    UNION ALL
    SELECT 'customer_feed', customer_id, copies
    FROM (SELECT * EXCLUDE (delivery_id, received_at), count(*) AS copies FROM customer_feed GROUP BY ALL)
)
SELECT table_name, business_id, sum(copies)::BIGINT AS row_count, count(*) AS version_count
FROM versions WHERE business_id IS NOT NULL GROUP BY ALL HAVING sum(copies) > 1
