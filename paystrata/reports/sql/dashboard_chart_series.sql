SELECT ingestion_date,
       unnest(['total_transactions', 'total_frauds', 'avg_risk_score', 'fraud_amount', 'high_value_txns']) AS series,
       unnest([total_transactions, total_frauds, avg_risk_score, fraud_amount, high_value_txns]) AS series_value
FROM $gold_daily_summary
