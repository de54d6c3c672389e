WITH batch AS (FROM bronze_payments)
SELECT ingestion_date,
       CASE WHEN validation_reason IS NOT NULL THEN 'INVALID' WHEN is_tainted THEN 'COLLATERAL'
            WHEN copy_no = 1 THEN 'KEPT' ELSE 'DUPLICATE' END AS fate,
       count(*) AS row_count, coalesce(sum(abs(amount)), 0) AS absolute_amount,
       count(*) FILTER (isfraud = 1) AS fraud_rows
FROM $ranked_rows
GROUP BY ALL
