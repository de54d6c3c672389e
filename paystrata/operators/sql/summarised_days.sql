-- The daily summary of `accepted`.
SELECT ingestion_date,
       count(*) AS total_transactions,
       count(DISTINCT sender_id) AS unique_senders,
       count(DISTINCT receiver_id) AS unique_receivers,
       sum(isfraud)::BIGINT AS total_frauds,
       sum(isflaggedfraud)::BIGINT AS total_flagged_frauds,
       total_frauds / total_transactions AS fraud_rate,
       sum(amount) AS total_transaction_value,
       sum(if(isfraud = 1, amount, 0)) AS fraud_amount,
       avg(if(isfraud = 1, amount, 0)) AS avg_fraud_amount,
       sum(is_high_value)::BIGINT AS high_value_txns,
       sum(is_full_depletion)::BIGINT AS full_depletion_events,
       count(*) FILTER (transaction_type = 'CASH_OUT') AS cash_out_count,
       count(*) FILTER (transaction_type = 'TRANSFER') AS transfer_count,
       avg(risk_score) AS avg_risk_score,
       max(risk_score) AS max_risk_score,
       fraud_rate * 100 AS fraud_ratio_percent,
       strftime(ingestion_date, '%Y_%m') AS year_month
FROM $scored_rows
GROUP BY ingestion_date
