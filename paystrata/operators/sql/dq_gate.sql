WITH latest AS (
    SELECT created_timestamp, * EXCLUDE (created_timestamp)
    FROM validation_metrics
    WHERE metric_type = 'silver'
    ORDER BY ALL DESC NULLS LAST
    LIMIT 1
)
SELECT max(run_id) AS run_id, max(total_records) AS total_records, max(invalid_records) AS invalid_records,
       max(failure_rate) AS failure_rate, 0.05::DOUBLE AS threshold,
       if(count(*) = 0 OR max(failure_rate) <= 0.05, 'PASS', 'FAIL') AS verdict
FROM latest
