SELECT own.transaction_id, own.sender_id, own.step, count(*) FILTER (other.step = own.step) AS txns_1h,
       count(*) AS txns_24h, coalesce(round(sum(other.amount::VARCHAR::DECIMAL(26, 10)), 2), 0)::DOUBLE AS amount_24h,
       max(other.amount) AS max_amount_24h, count(DISTINCT other.receiver_id) AS receivers_24h
FROM silver_payments AS own
JOIN silver_payments AS other ON other.sender_id = own.sender_id AND own.step - other.step BETWEEN 0 AND 23
GROUP BY ALL
