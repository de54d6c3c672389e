WITH RECURSIVE moves AS (
    SELECT transaction_id, transaction_type, sender_id, receiver_id, step, isfraud
    FROM silver_payments
    WHERE transaction_type IN ('TRANSFER', 'CASH_OUT') AND sender_id <> receiver_id
), chains AS (
    SELECT *, 0 AS hops, transaction_id AS origin_id FROM moves WHERE transaction_type = 'TRANSFER' AND isfraud = 1
    UNION
    SELECT moves.*, hops + 1, origin_id
    FROM chains
    JOIN moves ON moves.sender_id = chains.receiver_id AND moves.step - chains.step BETWEEN 1 AND 24
    WHERE chains.transaction_type = 'TRANSFER'
)
SELECT * EXCLUDE (isfraud)
FROM chains
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY hops, origin_id) = 1
