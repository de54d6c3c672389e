SELECT transaction_id, receiver_id, count(*) OVER earlier AS known_rows,
       count(*) FILTER (isfraud = 1) OVER earlier AS known_frauds,
       avg(if(isfraud = 1, 1, 0)) OVER earlier AS known_fraud_rate,
       max(ingestion_timestamp) FILTER (isfraud = 1) OVER earlier AS last_fraud_loaded
FROM silver_payments
WINDOW earlier AS (PARTITION BY receiver_id ORDER BY ingestion_timestamp RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
