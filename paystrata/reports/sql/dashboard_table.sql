-- Without gold_processed_timestamp, which differs from run to run.
SELECT ingestion_date, strftime(ingestion_date, '%Y-%m-%d') AS day_label, * EXCLUDE (ingestion_date, year_month)
FROM $gold_daily_summary
ORDER BY ingestion_date DESC
