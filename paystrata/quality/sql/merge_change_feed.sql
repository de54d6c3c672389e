WITH batch AS $bronze_increment, fields AS (
    SELECT transaction_id,
           unnest(['oldbalanceorg', 'newbalanceorig', 'oldbalancedest', 'newbalancedest', 'isfraud', 'isflaggedfraud'])
               AS field_name,
           unnest([s.oldbalanceorg, s.newbalanceorig, s.oldbalancedest, s.newbalancedest, s.isfraud, s.isflaggedfraud])
               AS old_value,
           unnest([i.oldbalanceorg, i.newbalanceorig, i.oldbalancedest, i.newbalancedest, i.isfraud, i.isflaggedfraud])
               AS new_value,
           s.ingestion_date AS old_date, i.ingestion_date AS new_date
    FROM silver_payments AS s
    JOIN $surviving_rows AS i USING (transaction_id)
)
FROM fields
WHERE old_value IS DISTINCT FROM new_value
