-- The typed values of every good purchase line.
WITH records AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){11}') THEN [
               nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",\r\n]*),', 1)
           ] END AS f
    FROM csv_lines WHERE feed = 'purchases' AND line_no > 1
),
typed AS (
    SELECT line_id, f, f[1] AS transaction_id, f[2] AS customer_id, f[3] AS product_id,
           try_strptime(regexp_extract(f[4], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')
               AS transaction_date,
           try_cast(regexp_extract(f[5], '^-?[0-9]+$') AS INTEGER) AS quantity,
           try_cast(regexp_extract(f[6], '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(10, 2)) AS unit_price,
           try_cast(regexp_extract(f[7], '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(5, 2)) AS discount_pct,
           try_cast(regexp_extract(f[8], '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(12, 2)) AS total_amount,
           f[9] AS channel, f[10] AS campaign_id,
           CASE lower(f[11]) WHEN 'true' THEN true WHEN 'false' THEN false END AS ad_exposed
    FROM records
)
SELECT * EXCLUDE (f) FROM typed
WHERE transaction_id IS NOT NULL AND ad_exposed IS NOT NULL
  AND (f[4] IS NULL OR year(transaction_date) > 0) AND (f[5] IS NULL OR quantity IS NOT NULL)
  AND (f[6] IS NULL OR unit_price IS NOT NULL) AND (f[7] IS NULL OR discount_pct IS NOT NULL)
  AND (f[8] IS NULL OR total_amount IS NOT NULL)
