-- The judged rows of `batch`, numbered within their id from the one that survives deduplication.
SELECT *,
       row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC, row_order DESC) AS copy_no,
       count(validation_reason) OVER (PARTITION BY transaction_id) > 0 AS is_tainted
FROM (SELECT *, row_number() OVER () AS row_order FROM (FROM $judged_rows ORDER BY ALL NULLS FIRST))
