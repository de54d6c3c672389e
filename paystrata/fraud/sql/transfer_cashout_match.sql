WITH priced AS (FROM $priced_silver WHERE amount > 0)
SELECT cashout.transaction_id AS cashout_id, transfer.transaction_id AS transfer_id, cashout.sender_id AS account_id,
       transfer.sender_id AS origin_id, cashout.step - transfer.step AS hours_between,
       transfer.amount AS transfer_amount, cashout.amount AS cashout_amount,
       count(*) OVER (PARTITION BY cashout_id) AS candidates
FROM priced AS cashout
JOIN priced AS transfer ON transfer.receiver_id = cashout.sender_id AND transfer.sender_id <> transfer.receiver_id
WHERE cashout.transaction_type = 'CASH_OUT' AND transfer.transaction_type = 'TRANSFER'
  AND hours_between BETWEEN 0 AND 24 AND 10 * cashout.cents BETWEEN 9 * transfer.cents AND 10 * transfer.cents
QUALIFY row_number() OVER (PARTITION BY cashout_id ORDER BY hours_between, transfer_id) = 1
