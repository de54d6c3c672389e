WITH batch AS $bronze_increment, judged AS (
    SELECT *,
           count(DISTINCT (step, type, amount, nameorig, oldbalanceorg, newbalanceorig, namedest, oldbalancedest,
                           newbalancedest, isfraud, isflaggedfraud))
               OVER (PARTITION BY transaction_id, source_file, ingestion_timestamp) AS versions
    FROM $judged_rows
), stored AS (
    SELECT transaction_id, isfraud AS stored_label, ingestion_timestamp AS silver_ingestion_timestamp FROM silver_payments
), found AS (
    SELECT * EXCLUDE (versions, stored_label) REPLACE (concat_ws(',', validation_reason,
               if(versions > 1, 'CONFLICTING_COPIES', NULL),
               if(isfraud <> stored_label, 'LABEL_CONFLICT', NULL)) AS validation_reason)
    FROM judged
    LEFT JOIN stored USING (transaction_id)
)
SELECT DISTINCT * REPLACE (array_to_string(list_sort(string_split(validation_reason, ',')), ',') AS validation_reason)
FROM found
WHERE validation_reason <> ''
