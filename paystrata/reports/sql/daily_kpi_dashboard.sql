SELECT ingestion_date, count(*) AS total_transactions, sum(amount) AS total_transaction_value,
       sum(if(isfraud = 1, amount, 0)) AS fraud_amount, 100 * sum(isfraud) / count(*) AS fraud_ratio_percent,
       avg(risk_score) AS avg_risk_score, count(*) FILTER (amount > 200000) AS high_value_txns
FROM $scored_silver
GROUP BY ingestion_date
ORDER BY ingestion_date
