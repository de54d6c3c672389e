WITH checks AS (
    SELECT ingestion_date, amount, validation_reason AS reasons,
           unnest(['INVALID_AMOUNT', 'INVALID_TRANSACTION_TYPE', 'MISSING_REQUIRED_FIELDS',
                   'NEGATIVE_OR_INVALID_BALANCE']) AS rule_name
    FROM $judged_bronze
)
SELECT ingestion_date, rule_name AS validation_reason, count(*) AS total_rows,
       count(*) FILTER (contains(reasons, rule_name)) AS failed_rows,
       count(*) FILTER (reasons = rule_name) AS only_reason_rows, failed_rows / total_rows AS failure_share,
       coalesce(sum(abs(amount)) FILTER (contains(reasons, rule_name)), 0) AS held_amount
FROM checks
GROUP BY ingestion_date, rule_name
