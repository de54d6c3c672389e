SELECT DISTINCT ingestion_date, strftime(ingestion_date, '%Y-%m-%d') AS day_label
FROM silver_payments
ORDER BY ingestion_date DESC
