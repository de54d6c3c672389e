WITH loads AS (
    SELECT transaction_id, ingestion_timestamp AS valid_from,
           struct_pack(oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest, isfraud, isflaggedfraud) AS state
    FROM bronze_payments
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id, ingestion_timestamp
        ORDER BY oldbalanceorg DESC, newbalanceorig DESC, oldbalancedest DESC, newbalancedest DESC, isfraud DESC,
                 isflaggedfraud DESC)
), openings AS (
    FROM loads
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY transaction_id ORDER BY valid_from)
)
SELECT transaction_id, (row_number() OVER in_time)::INTEGER AS version_no, state.*, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM openings
WINDOW in_time AS (PARTITION BY transaction_id ORDER BY valid_from)
