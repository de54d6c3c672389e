WITH labelled AS (
    SELECT *, avg(isfraud) OVER (PARTITION BY transaction_type) AS type_rate
    FROM silver_payments
    WHERE isfraud IN (0, 1)
)
SELECT ((step - 1) % 24 + 24) % 24 AS hour_of_day, transaction_type, count(*) AS labelled_rows,
       sum(isfraud)::BIGINT AS fraud_rows, avg(isfraud) AS fraud_rate, fraud_rate / nullif(max(type_rate), 0) AS lift
FROM labelled
GROUP BY hour_of_day, transaction_type
