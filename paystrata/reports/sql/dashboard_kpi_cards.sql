SELECT coalesce(sum(total_transactions), 0)::BIGINT AS total_transactions,
       coalesce(sum(total_frauds), 0)::BIGINT AS total_frauds,
       coalesce(sum(fraud_amount), 0) AS fraud_amount,
       avg(fraud_ratio_percent) AS avg_fraud_percent,
       coalesce(sum(total_transaction_value), 0) AS total_transaction_value
FROM $gold_daily_summary
