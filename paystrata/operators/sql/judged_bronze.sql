WITH batch AS (FROM bronze_payments)
FROM $judged_rows
