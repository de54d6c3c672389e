WITH stamps AS (
    SELECT 'silver' AS layer, ingestion_timestamp AS stamp, ingestion_date FROM bronze_payments
    UNION ALL
    SELECT 'gold', silver_processing_timestamp, ingestion_date FROM silver_payments
), judged AS (
    SELECT *, stamp IS NOT NULL AND coalesce(stamp > mark OR (stamp = mark AND layer = 'silver'), true) AS pending
    FROM (VALUES ('silver'), ('gold')) AS layers (layer)
    LEFT JOIN layer_watermarks AS marks (layer, mark) USING (layer)
    LEFT JOIN stamps USING (layer)
)
SELECT layer, mark AS watermark_before, count(*) FILTER (pending) AS pending_rows,
       count(DISTINCT ingestion_date) FILTER (pending) AS pending_days,
       count(*) FILTER (stamp = mark) AS boundary_rows,
       coalesce(max(stamp) FILTER (pending), mark) AS watermark_after
FROM judged
GROUP BY layer, mark
