WITH outflows AS (
    SELECT *, sum(cents) OVER (PARTITION BY sender_id, event_date ORDER BY step) AS so_far
    FROM $priced_silver
    WHERE amount > 0 AND transaction_type IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT')
)
SELECT sender_id, event_date, sum(cents)::BIGINT AS outflow_cents, count(*) AS txn_count,
       min(step) FILTER (so_far > 50000000) AS crossed_step
FROM outflows
GROUP BY ALL
HAVING sum(cents) > 50000000
