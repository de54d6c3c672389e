-- Silver after the survivors of `batch` were merged, with what happened to each row.
WITH incoming AS $surviving_rows
SELECT *, if(transaction_id IN (SELECT transaction_id FROM silver_payments), 'UPDATE', 'INSERT') AS merge_action
FROM incoming
UNION ALL
SELECT * EXCLUDE (silver_processing_timestamp), 'KEEP'
FROM silver_payments
ANTI JOIN incoming USING (transaction_id)
