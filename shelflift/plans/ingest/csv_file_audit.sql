-- Header, broken lines and repeated lines of each delivered file.
WITH layouts(feed, header) AS (
    VALUES ('customers', 'customer_id,age,gender,region,loyalty_tier,signup_date,email_opt_in'),
           ('products', 'product_id,product_name,category,base_price,margin_pct,brand'),
           ('purchases', 'transaction_id,customer_id,product_id,transaction_date,quantity,'
                         || 'unit_price,discount_pct,total_amount,channel,campaign_id,ad_exposed')
),
lines AS (
    SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
              AND len(regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",\r\n]*),'))
                  = len(string_split(header, ',')) AS whole,
           min(line_id) FILTER (line_no > 1) OVER (PARTITION BY feed, line_text) AS first_id
    FROM csv_lines LEFT JOIN layouts USING (feed)
)
SELECT feed, file_name, count(*) FILTER (line_no = 1 AND line_text = header) > 0 AS header_ok,
       count(*) FILTER (line_no > 1) AS data_lines,
       count(*) FILTER (line_no > 1 AND whole IS NOT TRUE) AS broken_lines,
       count(line_text) FILTER (line_no > 1 AND line_id > first_id) AS repeated_lines
FROM lines GROUP BY feed, file_name
