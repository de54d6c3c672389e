SELECT transaction_id, sum(copies)::BIGINT AS source_rows, count(*) AS distinct_rows,
       if(transaction_id IN (SELECT transaction_id FROM silver_payments), 'AMBIGUOUS_MATCH', 'DUPLICATE_INSERT')
           AS outcome
FROM (SELECT *, count(*) AS copies FROM bronze_resends GROUP BY ALL)
GROUP BY transaction_id
HAVING source_rows > 1
