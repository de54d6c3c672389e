WITH accepted AS (
    SELECT * RENAME (type AS transaction_type, nameorig AS sender_id, namedest AS receiver_id)
    FROM $judged_bronze
    WHERE validation_reason IS NULL
)
SELECT DISTINCT transaction_id, sender_id, receiver_id, transaction_type, amount, risk_score
FROM $scored_rows
WHERE risk_score >= 7
