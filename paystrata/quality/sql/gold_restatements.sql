WITH batch AS $bronze_increment, published AS (
    SELECT ingestion_date, count(*) AS payments, coalesce(sum(isfraud), 0)::BIGINT AS frauds,
           coalesce(sum(round(amount::VARCHAR::DECIMAL(26, 10) * 100)), 0)::BIGINT AS cents
    FROM silver_payments
    GROUP BY ALL
), merged AS (
    SELECT ingestion_date, count(*) AS payments, sum(isfraud)::BIGINT AS frauds,
           sum(round(amount::VARCHAR::DECIMAL(26, 10) * 100))::BIGINT AS cents
    FROM $merged_rows
    GROUP BY ALL
)
SELECT ingestion_date,
       published.payments AS payments_before, coalesce(merged.payments, 0) AS payments_after,
       published.frauds AS frauds_before, coalesce(merged.frauds, 0) AS frauds_after,
       published.cents AS cents_before, coalesce(merged.cents, 0) AS cents_after
FROM published
LEFT JOIN merged USING (ingestion_date)
WHERE payments_before <> payments_after OR frauds_before <> frauds_after OR cents_before <> cents_after
