-- Null counts of every input column.
WITH filled AS (
    FROM (SELECT 'purchases' AS table_name, count(*) AS row_count, count(COLUMNS(*))
          FROM purchases)
    UNPIVOT (n FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'customers' AS table_name, count(*) AS row_count, count(COLUMNS(*))
          FROM customers)
    UNPIVOT (n FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'products' AS table_name, count(*) AS row_count, count(COLUMNS(*))
          FROM products)
    UNPIVOT (n FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'campaigns' AS table_name, count(*) AS row_count, count(COLUMNS(*))
          FROM campaigns)
    UNPIVOT (n FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'purchase_feed' AS table_name, count(*) AS row_count, count(COLUMNS(*))
          FROM purchase_feed)
    UNPIVOT (n FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'customer_feed' AS table_name, count(*) AS row_count, count(COLUMNS(*))
          FROM customer_feed)
    UNPIVOT (n FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
)
SELECT table_name, column_name, row_count, row_count - n AS null_count,
       table_name || '.' || column_name IN (
           'purchases.transaction_id', 'purchases.ad_exposed', 'purchase_feed.transaction_id',
           'purchase_feed.ad_exposed', 'customers.customer_id', 'customer_feed.customer_id',
           'products.product_id', 'campaigns.campaign_id') AS required,
       NOT required OR n = row_count AS passed
FROM filled
