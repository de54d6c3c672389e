SELECT own.transaction_id, own.sender_id, own.receiver_id, own.step, own.amount,
       count(DISTINCT earlier.receiver_id) AS known_payees, own.step - max(earlier.step) AS idle_hours
FROM silver_payments AS own
LEFT JOIN silver_payments AS earlier ON earlier.sender_id = own.sender_id AND earlier.step < own.step
WHERE own.transaction_type = 'TRANSFER' AND own.amount > 200000 AND own.sender_id <> own.receiver_id
GROUP BY own.transaction_id, own.sender_id, own.receiver_id, own.step, own.amount
HAVING count(*) FILTER (earlier.receiver_id = own.receiver_id) = 0
