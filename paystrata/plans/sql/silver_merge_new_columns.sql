WITH batch AS (FROM bronze_resends), incoming AS $surviving_rows, accepted AS (
    SELECT * EXCLUDE (silver_processing_timestamp) FROM silver_payments ANTI JOIN incoming USING (transaction_id)
    UNION ALL BY NAME
    SELECT incoming.*, processing_timestamp FROM incoming LEFT JOIN silver_payments USING (transaction_id)
)
SELECT * EXCLUDE (channel, review_note), channel, review_note
FROM $scored_rows
