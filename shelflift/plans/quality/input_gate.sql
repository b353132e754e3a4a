-- The gate's verdict on inputs that all exist.
WITH sizes(input_name, min_rows, row_count) AS (
    SELECT 'customers', 1000::BIGINT, count(*) FROM customers
    UNION ALL
    SELECT 'products', 100, count(*) FROM products
    UNION ALL
    SELECT 'campaigns', 5, count(*) FROM campaigns
    UNION ALL
    SELECT 'purchases', 10000, count(*) FROM purchases
)
SELECT input_name, min_rows, if(row_count < min_rows, 'TOO FEW ROWS', 'OK') AS status,
       greatest(min_rows - row_count, 0) AS rows_short,
       bool_and(row_count >= min_rows) OVER () AS gate_passed
FROM sizes
