-- The first good line of each product, numbered by id.
WITH records AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){6}') THEN [
               nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",\r\n]*),', 1)
           ] END AS f
    FROM csv_lines WHERE feed = 'products' AND line_no > 1
),
winners AS (
    SELECT f[1] AS product_id, f[2] AS product_name, f[3] AS category,
           try_cast(regexp_extract(f[4], '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(10, 2)) AS base_price,
           try_cast(regexp_extract(f[5], '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(5, 2)) AS margin_pct,
           f[6] AS brand
    FROM records
    WHERE length(product_id) <= 10
      AND (f[4] IS NULL OR base_price IS NOT NULL) AND (f[5] IS NULL OR margin_pct IS NOT NULL)
      AND (length(product_name) > 255 OR length(category) > 50 OR length(brand) > 255) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_id) = 1
)
SELECT row_number() OVER (ORDER BY product_id) AS product_sk, * FROM winners
