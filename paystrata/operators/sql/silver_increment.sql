FROM silver_payments
WHERE silver_processing_timestamp > ALL (SELECT last_processed_timestamp FROM layer_watermarks WHERE layer = 'gold')
