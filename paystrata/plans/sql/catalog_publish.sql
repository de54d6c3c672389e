WITH merged AS (
    WITH batch AS $bronze_increment FROM $merged_rows
), shown(phase, layer, ingestion_date, isfraud, amount) AS (
    SELECT unnest([1, 2]), 'bronze', ingestion_date, isfraud, amount FROM bronze_payments
    UNION ALL SELECT 1, 'silver', ingestion_date, isfraud, amount FROM silver_payments
    UNION ALL SELECT 2, 'silver', ingestion_date, isfraud, amount FROM merged
), days AS (
    SELECT phase, layer || '_transactions' AS table_name, ingestion_date,
           count(*) AS row_count, sum(isfraud)::BIGINT AS frauds, sum(amount) AS total_value
    FROM shown
    GROUP BY ALL
)
FROM days
UNION ALL
SELECT * REPLACE ('gold_fraud_daily_summary' AS table_name, 1 AS row_count) FROM days WHERE table_name = 'silver_transactions'
