WITH quarantined AS $quarantine_bad_rows, batch AS (
    SELECT * REPLACE (translate(trim(type, ' '), 'abcdefghijklmnopqrstuvwxyz-', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ_') AS type)
             RENAME (validation_reason AS first_reason)
    FROM quarantined
), unhashed AS $judged_rows
SELECT transaction_id, source_file, ingestion_timestamp, first_reason AS validation_reason, type AS repaired_type,
       repaired.validation_reason AS remaining_reason, remaining_reason IS NULL AS released,
       if(released, hashed_id, NULL) AS new_transaction_id
FROM $hashed_rows AS repaired
