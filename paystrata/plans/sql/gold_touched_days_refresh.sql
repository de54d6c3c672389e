WITH batch AS $bronze_increment, accepted AS $merged_rows, incoming AS (
    FROM accepted WHERE merge_action <> 'KEEP'
), touched AS (
    SELECT ingestion_date FROM incoming
    UNION
    SELECT ingestion_date FROM silver_payments SEMI JOIN incoming USING (transaction_id)
)
SELECT *, ingestion_date IN (FROM touched) AS refreshed
FROM $summarised_days
