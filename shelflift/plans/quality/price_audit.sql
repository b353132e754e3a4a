-- Purchases charged differently from their list price.
WITH bought AS (SELECT DISTINCT * FROM purchases),
priced AS (
    SELECT *, round(base_price::DECIMAL(20, 2) * (1 - discount_pct), 2)::DECIMAL(14, 2)
                  AS expected_unit_price,
           (expected_unit_price::DECIMAL(24, 2) * quantity)::DECIMAL(24, 2) AS expected_total
    FROM bought JOIN products USING (product_id)
    WHERE quantity IS NOT NULL AND discount_pct IS NOT NULL AND base_price IS NOT NULL
)
SELECT transaction_id, product_id, unit_price, expected_unit_price, total_amount, expected_total,
       (total_amount - expected_total)::DECIMAL(24, 2) AS overcharge
FROM priced
WHERE unit_price IS DISTINCT FROM expected_unit_price OR total_amount IS DISTINCT FROM expected_total
