WITH gaps AS (
    SELECT *, step - lag(step) OVER (PARTITION BY sender_id ORDER BY step) AS gap FROM silver_payments
), numbered AS (
    SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY sender_id ORDER BY step) AS session_no FROM gaps
)
SELECT sender_id, min(step) AS first_step, max(step) AS last_step, count(*) AS txn_count,
       count(DISTINCT receiver_id) AS receivers, coalesce(sum(amount), 0) AS total_amount, txn_count >= 5 AS is_burst
FROM numbered
GROUP BY sender_id, session_no
