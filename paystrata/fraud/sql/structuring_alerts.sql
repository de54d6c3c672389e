WITH piece AS (FROM silver_payments WHERE transaction_type = 'TRANSFER' AND amount BETWEEN 180000 AND 200000)
SELECT sender_id, last_step, min(step) AS first_step, count(*) AS pieces, sum(amount) AS total_amount,
       count(DISTINCT receiver_id) AS receivers
FROM (SELECT DISTINCT sender_id, step AS last_step FROM piece)
JOIN piece USING (sender_id)
WHERE last_step - step BETWEEN 0 AND 23
GROUP BY ALL
HAVING count(*) >= 3
