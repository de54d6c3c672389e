SELECT 'Fraud' AS category, coalesce(sum(isfraud), 0)::BIGINT AS txn_count FROM silver_payments
UNION ALL
SELECT 'Non Fraud', count(*) - coalesce(sum(isfraud), 0)::BIGINT FROM silver_payments
