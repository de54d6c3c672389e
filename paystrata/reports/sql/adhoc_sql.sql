WITH layers AS (
    SELECT ingestion_date, true AS in_bronze FROM bronze_payments
    UNION ALL BY NAME
    SELECT ingestion_date, false AS in_bronze, risk_score, isfraud FROM $scored_silver
)
SELECT ingestion_date, count(*) FILTER (in_bronze) AS bronze_rows, count(*) FILTER (NOT in_bronze) AS silver_rows,
       count(*) FILTER (risk_score >= 7) AS high_risk_rows, silver_rows AS gold_transactions,
       100 * sum(isfraud) / silver_rows AS fraud_ratio_percent
FROM layers
GROUP BY ingestion_date
ORDER BY ingestion_date
