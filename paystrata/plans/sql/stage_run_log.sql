WITH outcome AS (
    SELECT *, (SELECT count(*) FROM bronze_payments) AS total FROM $medallion_gate_stop_resume WHERE attempt = 2
)
SELECT 'wallet_daily' AS job_name, 'silver' AS layer, 'SUCCESS' AS status,
       total - quarantined_rows AS records_processed, NULL::VARCHAR AS error_message, total AS total_records,
       total - quarantined_rows AS valid_records, quarantined_rows AS invalid_records, failure_rate,
       NULL::BIGINT AS aggregated_records
FROM outcome
WHERE total > 0
UNION ALL
SELECT 'wallet_daily', 'gate', if(verdict = 'PASS', 'SUCCESS', 'FAILED'), total,
       if(verdict = 'PASS', NULL, format('{} of {} rows are invalid, against a threshold of 0.05', quarantined_rows, total)),
       NULL, NULL, NULL, NULL, NULL
FROM outcome
UNION ALL
SELECT 'wallet_daily', 'gold', 'SUCCESS', gold_days, if(gold_days = 0, 'No Silver rows since the watermark', NULL),
       nullif(gold_transactions, 0), NULL, NULL, NULL, nullif(gold_days, 0)
FROM outcome
WHERE verdict = 'PASS'
