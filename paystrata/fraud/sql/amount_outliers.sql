WITH priced AS (FROM $priced_silver WHERE amount >= 0.01)
SELECT own.transaction_id, own.sender_id, own.step, own.amount, count(*) AS history_rows,
       avg(earlier.cents) / 100 AS history_mean, own.amount / history_mean AS ratio
FROM priced AS own
JOIN priced AS earlier ON earlier.sender_id = own.sender_id AND earlier.step < own.step
GROUP BY own.transaction_id, own.sender_id, own.step, own.amount, own.cents
HAVING count(*) >= 5 AND own.cents::HUGEINT * count(*) > 5 * sum(earlier.cents)
