SELECT ingestion_date, count(*) AS total_transactions, sum(isfraud)::BIGINT AS total_frauds,
       sign(total_frauds) * ((20000 * abs(total_frauds) + count(*)) // (2 * count(*))) / 100 AS fraud_percentage,
       sum(if(isfraud = 1, amount, 0)) AS fraud_amount
FROM silver_payments
GROUP BY ingestion_date
ORDER BY ingestion_date
