-- Every customer line with its typed values or its first problem.
WITH records AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){7}') THEN [
               nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",\r\n]*),', 1)
           ] END AS f
    FROM csv_lines WHERE feed = 'customers' AND line_no > 1
),
typed AS (
    SELECT line_id, f[1] AS customer_id, try_cast(regexp_extract(f[2], '^-?[0-9]+$') AS INTEGER) AS age,
           f[3] AS gender, f[4] AS region, f[5] AS loyalty_tier,
           try_cast(regexp_extract(f[6], '^\d{4}-\d\d-\d\d$') AS DATE) AS signup_date,
           CASE lower(f[7]) WHEN 'true' THEN true WHEN 'false' THEN false END AS email_opt_in,
           CASE WHEN f IS NULL THEN 'structure'
                WHEN customer_id IS NULL THEN 'customer_id'
                WHEN f[2] IS NOT NULL AND age IS NULL THEN 'age'
                WHEN f[6] IS NOT NULL AND coalesce(year(signup_date), 0) = 0 THEN 'signup_date'
                WHEN f[7] IS NOT NULL AND email_opt_in IS NULL THEN 'email_opt_in' END AS problem
    FROM records
)
SELECT line.line_id, good.* EXCLUDE (line_id, problem), line.problem
FROM typed line LEFT JOIN typed good ON good.line_id = line.line_id AND good.problem IS NULL
