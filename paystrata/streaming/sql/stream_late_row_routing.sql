WITH timed AS (
    SELECT *, max(step) OVER (ORDER BY ingestion_timestamp RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) - 72 AS horizon_step
    FROM bronze_payments
)
SELECT ingestion_timestamp, horizon_step, count(step) - count(*) FILTER (step < horizon_step) AS on_time_rows,
       count(*) FILTER (step < horizon_step) AS late_rows, count(*) - count(step) AS untimed_rows
FROM timed
GROUP BY ALL
