-- The products whose text fits, numbered by id.
WITH dim_product AS (
    SELECT row_number() OVER (ORDER BY product_id) AS product_sk, * FROM products
    WHERE length(product_id) <= 10
      AND (length(product_name) > 255 OR length(category) > 50 OR length(brand) > 255) IS NOT TRUE
)
SELECT * FROM dim_product
