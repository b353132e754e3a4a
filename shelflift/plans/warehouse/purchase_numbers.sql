-- All purchases numbered by id, with their date keys.
SELECT row_number() OVER (ORDER BY transaction_id) AS transaction_sk, transaction_id,
       strftime(transaction_date, '%Y%m%d')::INTEGER AS date_sk
FROM (SELECT DISTINCT * FROM purchases)
