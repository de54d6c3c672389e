WITH spread AS (
    SELECT *, (floor((step - 1) / 6)::BIGINT - unnest([0, 1, 2, 3])) * 6 AS first_hour FROM silver_payments
)
SELECT TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_hours(first_hour) AS window_start,
       window_start + to_hours(24) AS window_end, transaction_type, count(*) AS txn_count,
       count(*) FILTER (isfraud = 1) AS fraud_rows, fraud_rows / txn_count AS fraud_rate,
       coalesce(sum(amount), 0) AS total_amount
FROM spread
GROUP BY first_hour, transaction_type
