WITH batch AS (FROM bronze_payments), accepted AS $surviving_rows
FROM $scored_rows
