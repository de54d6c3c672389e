WITH payments AS (
    SELECT DATE '2024-01-01' + floor((min(step) - 1) / 24)::INTEGER AS event_date,
           (min(ingestion_date) - event_date)::INTEGER AS delay_days
    FROM bronze_payments
    WHERE step IS NOT NULL
    GROUP BY transaction_id
)
SELECT DISTINCT event_date, delay_days, count(*) OVER (PARTITION BY event_date, delay_days) AS payments,
       cume_dist() OVER (PARTITION BY event_date ORDER BY delay_days) AS cumulative_share
FROM payments
