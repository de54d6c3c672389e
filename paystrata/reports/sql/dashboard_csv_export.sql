SELECT * EXCLUDE (year_month)
FROM $gold_daily_summary
WHERE isodow(ingestion_date) <= 5
