WITH daily AS (
    SELECT ingestion_date, count(*) AS payments, count(*) FILTER (isfraud = 1) AS frauds
    FROM silver_payments
    GROUP BY ALL
)
SELECT own.ingestion_date, own.payments AS total_transactions, own.frauds AS fraud_rows,
       own.frauds / own.payments AS fraud_rate, count(earlier.payments)::INTEGER AS baseline_days,
       sum(earlier.frauds) / sum(earlier.payments) AS baseline_rate,
       baseline_days >= 3 AND own.frauds * sum(earlier.payments) > 2 * sum(earlier.frauds) * own.payments AS is_spike
FROM daily AS own
LEFT JOIN daily AS earlier ON own.ingestion_date - earlier.ingestion_date BETWEEN 1 AND 7
GROUP BY own.ingestion_date, own.payments, own.frauds
