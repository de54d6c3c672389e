WITH watchlist AS (
    SELECT receiver_id AS account_id, count(*) AS past_frauds
    FROM silver_payments
    WHERE transaction_type = 'TRANSFER' AND isfraud = 1
    GROUP BY ALL
), sides AS (
    SELECT transaction_id, unnest(['sender', 'receiver']) AS side, unnest([nameorig, namedest]) AS account_id, amount,
           ingestion_timestamp
    FROM bronze_payments
)
FROM sides
JOIN watchlist USING (account_id)
