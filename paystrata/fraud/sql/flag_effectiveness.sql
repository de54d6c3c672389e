SELECT transaction_type,
       count(*) FILTER (isflaggedfraud = 1 AND isfraud = 1) AS true_positives,
       count(*) FILTER (isflaggedfraud = 1 AND isfraud = 0) AS false_positives,
       count(*) FILTER (isflaggedfraud = 0 AND isfraud = 1) AS false_negatives,
       count(*) FILTER (isflaggedfraud = 0 AND isfraud = 0) AS true_negatives,
       count(*) FILTER ((isflaggedfraud IN (0, 1) AND isfraud IN (0, 1)) IS NOT TRUE) AS unknown_rows,
       true_positives / nullif(true_positives + false_positives, 0) AS flag_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS flag_recall,
       coalesce(sum(amount) FILTER (isflaggedfraud = 0 AND isfraud = 1), 0) AS missed_amount
FROM silver_payments
GROUP BY transaction_type
