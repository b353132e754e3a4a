-- Values that are too long or too large for the warehouse.
WITH texts(table_name, row_id, column_name, value, width) AS (
    SELECT 'purchases', transaction_id, unnest(['transaction_id', 'channel']),
           unnest([transaction_id, channel]), unnest([15, 20])
    FROM purchases
    UNION ALL
    SELECT 'purchase_feed', delivery_id::VARCHAR, unnest(['transaction_id', 'channel']),
           unnest([transaction_id, channel]), unnest([15, 20])
    FROM purchase_feed
    UNION ALL
    SELECT 'customers', customer_id, unnest(['customer_id', 'gender', 'region', 'loyalty_tier']),
           unnest([customer_id, gender, region, loyalty_tier]), unnest([10, 10, 100, 20])
    FROM customers
    UNION ALL
    SELECT 'products', product_id, unnest(['product_id', 'product_name', 'category', 'brand']),
           unnest([product_id, product_name, category, brand]), unnest([10, 255, 50, 255])
    FROM products
    UNION ALL
    SELECT 'campaigns', campaign_id,
           unnest(['campaign_id', 'campaign_name', 'channel', 'target_category', 'target_audience']),
           unnest([campaign_id, campaign_name, channel, target_category, target_audience]),
           unnest([10, 255, 50, 50, 50])
    FROM campaigns
),
numbers AS (
    SELECT delivery_id,
           unnest(['quantity', 'unit_price', 'discount_pct', 'total_amount']) AS column_name,
           unnest([quantity NOT BETWEEN -2147483648 AND 2147483647, abs(unit_price) >= 99999999.995,
                   abs(discount_pct) >= 999.995, abs(total_amount) >= 9999999999.995]) AS overflows
    FROM purchase_feed
)
SELECT table_name, row_id, column_name, 'too_long' AS problem, length(value)::INTEGER AS text_length
FROM texts WHERE length(value) > width
UNION
SELECT 'purchase_feed', delivery_id::VARCHAR, column_name, 'too_large', NULL
FROM numbers WHERE overflows
