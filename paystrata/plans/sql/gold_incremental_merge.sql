WITH first_run AS (
    WITH accepted AS (FROM silver_payments ANTI JOIN $silver_increment USING (transaction_id))
    FROM $summarised_days
), second_run AS (
    WITH accepted AS $silver_increment
    FROM $summarised_days
)
SELECT *, 1 AS written_by_run FROM first_run ANTI JOIN second_run USING (ingestion_date)
UNION ALL
SELECT *, 2 FROM second_run
