SELECT transfer.transaction_id AS transfer_id, cashout.transaction_id AS cashout_id, transfer.sender_id AS origin_id,
       cashout.sender_id AS account_id, transfer.amount, cashout.step - transfer.step AS hours_between
FROM silver_payments AS transfer
JOIN silver_payments AS cashout ON cashout.sender_id = transfer.receiver_id AND cashout.amount = transfer.amount
WHERE transfer.transaction_type = 'TRANSFER' AND cashout.transaction_type = 'CASH_OUT'
  AND hours_between BETWEEN 0 AND 24
