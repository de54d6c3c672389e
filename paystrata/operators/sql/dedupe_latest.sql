WITH batch AS (FROM bronze_payments), arrivals AS (
    SELECT transaction_id, count(*) AS copies, count(DISTINCT source_file) AS file_count,
           min(ingestion_timestamp) AS first_seen
    FROM batch
    GROUP BY transaction_id
)
SELECT * EXCLUDE (validation_reason, row_order, copy_no, is_tainted)
FROM $ranked_rows
JOIN arrivals USING (transaction_id)
WHERE copy_no = 1
