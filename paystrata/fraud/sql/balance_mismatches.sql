WITH moves AS (
    SELECT *, if(transaction_type = 'CASH_IN', -cents, cents) AS moved
    FROM $priced_silver
    WHERE transaction_type IS NOT NULL
), sides (transaction_id, side, account_id, opening, closing, moved) AS (
    SELECT transaction_id, 'sender', sender_id, oldbalanceorg, newbalanceorig, -moved FROM moves
    UNION ALL
    SELECT transaction_id, 'receiver', receiver_id, oldbalancedest, newbalancedest, moved FROM moves
    WHERE receiver_id NOT LIKE 'M%'
)
SELECT transaction_id, side, account_id,
       round(opening::VARCHAR::DECIMAL(26, 10) * 100)::BIGINT + moved AS expected_cents,
       round(closing::VARCHAR::DECIMAL(26, 10) * 100)::BIGINT - expected_cents AS gap_cents
FROM sides
WHERE gap_cents <> 0
