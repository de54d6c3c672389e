WITH totals AS (
    SELECT transaction_type, count(*) AS payments, count(amount) AS amounts,
           sum(amount::VARCHAR::DECIMAL(26, 10)) AS exact_total
    FROM silver_payments
    GROUP BY transaction_type
)
SELECT transaction_type, payments AS total_transactions, round(exact_total, 2)::DOUBLE AS total_amount,
       sign(exact_total) * ((floor(abs(exact_total) * 200)::HUGEINT + amounts) // (2 * amounts)) / 100 AS avg_amount
FROM totals
ORDER BY total_amount DESC NULLS LAST
