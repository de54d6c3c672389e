SELECT own.transaction_id, original.transaction_id AS original_id, sender_id, receiver_id, amount,
       own.step - original.step AS hours_after
FROM silver_payments AS own
JOIN silver_payments AS original USING (sender_id, receiver_id, transaction_type, amount)
WHERE transaction_type IN ('PAYMENT', 'DEBIT') AND hours_after IN (1, 2)
QUALIFY row_number() OVER (PARTITION BY own.transaction_id ORDER BY hours_after, original_id) = 1
