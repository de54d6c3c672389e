WITH accepted AS (FROM silver_payments)
FROM $scored_rows
