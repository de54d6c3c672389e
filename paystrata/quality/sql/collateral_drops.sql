WITH judged AS $judged_bronze, tainted AS (
    SELECT transaction_id, count(*) AS bad_rows, max(ingestion_timestamp) AS last_bad
    FROM judged
    WHERE validation_reason IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (validation_reason, last_bad), ingestion_timestamp > last_bad AS arrived_later
FROM judged
JOIN tainted USING (transaction_id)
WHERE validation_reason IS NULL
