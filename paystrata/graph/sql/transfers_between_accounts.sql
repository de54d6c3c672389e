FROM silver_payments
WHERE transaction_type = 'TRANSFER' AND sender_id <> receiver_id
