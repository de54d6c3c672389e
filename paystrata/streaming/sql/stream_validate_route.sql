SELECT ingestion_date, coalesce(validation_reason, 'VALID') AS outcome, count(*) AS row_count,
       coalesce(sum(abs(amount)), 0) AS absolute_amount
FROM $judged_bronze
GROUP BY ALL
