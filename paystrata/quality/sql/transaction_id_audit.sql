WITH unhashed AS (FROM bronze_payments)
SELECT transaction_id, count(DISTINCT (step, type, amount, nameorig, namedest)) AS payments, count(*) AS row_count,
       count(*) FILTER (hashed_id <> transaction_id) AS mismatched_rows,
       if(payments > 1, 'SHARED', 'MISMATCH') AS finding
FROM $hashed_rows
GROUP BY transaction_id
HAVING payments > 1 OR mismatched_rows > 0
