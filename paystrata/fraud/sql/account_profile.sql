WITH involved AS (
    SELECT *, unnest(list_distinct([sender_id, receiver_id])) AS account_id FROM silver_payments
)
SELECT account_id, count(*) FILTER (sender_id = account_id) AS sent_rows,
       count(*) FILTER (receiver_id = account_id) AS received_rows,
       coalesce(sum(amount) FILTER (sender_id = account_id), 0) AS sent_amount,
       coalesce(sum(amount) FILTER (receiver_id = account_id), 0) AS received_amount,
       count(DISTINCT if(sender_id = account_id, receiver_id, sender_id)) FILTER (sender_id <> receiver_id)
           AS counterparties,
       min(step) AS first_step, max(step) AS last_step, count(DISTINCT floor((step - 1) / 24)) AS active_days,
       count(*) FILTER (isfraud = 1) AS fraud_rows
FROM involved
GROUP BY account_id
