WITH bins AS (
    SELECT unnest([0, 100, 1000, 10000, 50000, 200000, 1000000]) AS low,
           unnest([100, 1000, 10000, 50000, 200000, 1000000, 'NaN'::DOUBLE]) AS high
), days AS (
    SELECT ingestion_date, type AS transaction_type, low, count(*) AS day_rows,
           (count(*) FILTER (amount > low AND amount <= high) + 0.5) / (day_rows + 3.5) AS p
    FROM bronze_payments
    JOIN bins ON amount > 0
    GROUP BY ingestion_date, type, low
), baseline AS (
    SELECT transaction_type, low, count(*) AS baseline_rows,
           (count(*) FILTER (amount > low AND amount <= high) + 0.5) / (baseline_rows + 3.5) AS q
    FROM silver_payments
    JOIN bins ON amount > 0
    GROUP BY transaction_type, low
)
SELECT ingestion_date, transaction_type, day_rows, baseline_rows, sum((p - q) * ln(p / q)) AS psi, psi > 0.2 AS drifted
FROM days
JOIN baseline USING (transaction_type, low)
GROUP BY ingestion_date, transaction_type, day_rows, baseline_rows
