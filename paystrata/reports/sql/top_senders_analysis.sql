SELECT sender_id, count(*) AS txn_count, round(sum(amount::VARCHAR::DECIMAL(26, 10)), 2)::DOUBLE AS total_amount_sent
FROM silver_payments
GROUP BY sender_id
ORDER BY total_amount_sent DESC NULLS LAST, sender_id
LIMIT 20
