WITH candidates(rule_name) AS (
    VALUES ('MISSING_AMOUNT'), ('MISSING_TYPE'), ('SELF_PAYMENT'), ('UNKNOWN_LABEL')
), batch AS (FROM bronze_payments), judged AS $judged_bronze, caught AS (
    SELECT transaction_id, transaction_id IN (SELECT transaction_id FROM $surviving_rows WHERE isfraud = 1) AS is_fraud,
           transaction_id NOT IN (SELECT transaction_id FROM judged WHERE validation_reason IS NOT NULL) AS survives,
           unnest([
               if(amount IS NULL OR isnan(amount), 'MISSING_AMOUNT', NULL),
               if(type IS NULL, 'MISSING_TYPE', NULL),
               if(nameorig = namedest, 'SELF_PAYMENT', NULL),
               if(isfraud IN (0, 1) AND isflaggedfraud IN (0, 1), NULL, 'UNKNOWN_LABEL')
           ]) AS rule_name
    FROM judged
    WHERE validation_reason IS NULL
)
SELECT rule_name, count(transaction_id) AS newly_invalid_rows,
       count(transaction_id) / nullif((SELECT count(*) FROM judged), 0) AS added_failure_share,
       count(DISTINCT transaction_id) FILTER (survives) AS payments_lost,
       count(DISTINCT transaction_id) FILTER (is_fraud) AS frauds_lost
FROM candidates
LEFT JOIN caught USING (rule_name)
GROUP BY rule_name
