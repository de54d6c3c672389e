WITH poor AS (
    SELECT source_file, ingestion_timestamp FROM $batch_validation_metrics WHERE verdict = 'FAIL'
), former AS $silver_full_load, remaining AS (
    FROM bronze_payments ANTI JOIN poor USING (source_file, ingestion_timestamp)
), rebuilt AS (
    WITH batch AS (FROM remaining) FROM $surviving_rows
), quarantined AS (
    WITH batch AS (FROM remaining) SELECT DISTINCT * FROM $judged_rows WHERE validation_reason IS NOT NULL
), gold AS (
    WITH accepted AS (FROM rebuilt) FROM $summarised_days
), events(ingestion_date, event) AS (
    SELECT ingestion_date, 'recalled' FROM bronze_payments SEMI JOIN poor USING (source_file, ingestion_timestamp)
    UNION ALL SELECT ingestion_date, 'remaining' FROM remaining
    UNION ALL SELECT ingestion_date, 'quarantined' FROM quarantined
    UNION ALL SELECT ingestion_date, 'removed' FROM former ANTI JOIN rebuilt USING (transaction_id)
    UNION ALL SELECT ingestion_date, 'released' FROM rebuilt ANTI JOIN former USING (transaction_id)
    UNION ALL SELECT ingestion_date, 'restored' FROM rebuilt
        SEMI JOIN (FROM former SEMI JOIN poor USING (source_file, ingestion_timestamp)) USING (transaction_id)
)
SELECT ingestion_date,
       count(*) FILTER (event = 'recalled') AS recalled_rows,
       count(*) FILTER (event = 'quarantined') AS quarantined_rows,
       count(*) FILTER (event = 'removed') AS removed_payments,
       count(*) FILTER (event = 'restored') AS restored_payments,
       count(*) FILTER (event = 'released') AS released_payments,
       total_transactions, total_frauds, total_transaction_value
FROM events
LEFT JOIN gold USING (ingestion_date)
GROUP BY ALL
