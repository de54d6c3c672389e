WITH entries (account_id, step, transaction_id, opening, closing) AS (
    SELECT sender_id, step, transaction_id, oldbalanceorg, newbalanceorig FROM silver_payments
    UNION ALL
    SELECT receiver_id, step, transaction_id, oldbalancedest, newbalancedest FROM silver_payments
), alone AS (
    SELECT *, dense_rank() OVER (PARTITION BY account_id ORDER BY step) AS place
    FROM entries
    QUALIFY count(*) OVER (PARTITION BY account_id, step) = 1
)
SELECT later.account_id, later.step, later.transaction_id, earlier.step AS previous_step,
       earlier.transaction_id AS previous_transaction_id,
       round(later.opening::VARCHAR::DECIMAL(26, 10) * 100)::BIGINT
           - round(earlier.closing::VARCHAR::DECIMAL(26, 10) * 100)::BIGINT AS gap_cents
FROM alone AS later
JOIN alone AS earlier ON later.account_id = earlier.account_id AND later.place = earlier.place + 1
WHERE gap_cents <> 0
