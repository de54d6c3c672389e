WITH silver AS $silver_full_load, quarantine AS $quarantine_bad_rows, attempts AS (
    SELECT attempt, threshold::DOUBLE AS threshold, (SELECT count(*) FROM quarantine) AS held,
           (SELECT count(*) FROM quarantine) / (SELECT nullif(count(*), 0) FROM bronze_payments) AS failure_rate
    FROM (VALUES (1, 0.01), (2, 0.05)) AS thresholds (attempt, threshold)
)
SELECT attempt, threshold, failure_rate, if(failure_rate > threshold, 'FAIL', 'PASS') AS verdict,
       held AS quarantined_rows, (SELECT count(*) FROM silver) AS silver_rows,
       if(verdict = 'PASS', (SELECT count(DISTINCT ingestion_date) FROM silver), 0) AS gold_days,
       if(verdict = 'PASS', (SELECT count(*) FROM silver), 0) AS gold_transactions
FROM attempts
