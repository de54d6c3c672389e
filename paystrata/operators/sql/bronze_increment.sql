FROM bronze_payments
WHERE ingestion_timestamp >= ALL (SELECT last_processed_timestamp FROM layer_watermarks WHERE layer = 'silver')
