WITH batch AS $bronze_increment, silver AS (
    SELECT ingestion_date, count(*) AS payments, sum(amount) AS amount FROM $merged_rows GROUP BY ALL
), quarantine AS (
    SELECT ingestion_date, count(*) AS held
    FROM (SELECT DISTINCT * FROM $judged_rows WHERE validation_reason IS NOT NULL)
    GROUP BY ALL
)
SELECT ingestion_date, coalesce(payments, 0) AS silver_rows, coalesce(amount, 0) AS silver_amount,
       coalesce(held, 0) AS distinct_quarantined, coalesce(held, 0) AS stored_quarantined,
       coalesce((SELECT max(ingestion_timestamp) FROM batch),
                (SELECT last_processed_timestamp FROM layer_watermarks WHERE layer = 'silver')) AS watermark_after
FROM silver
FULL JOIN quarantine USING (ingestion_date)
