SELECT ['month_type', 'month', 'type', 'all'][grouping(year_month, transaction_type) + 1] AS grain,
       year_month, transaction_type, count(*) AS total_transactions,
       count(DISTINCT sender_id) AS unique_senders, count(DISTINCT receiver_id) AS unique_receivers,
       coalesce(sum(amount), 0) AS total_amount, count(*) FILTER (isfraud = 1) AS fraud_rows,
       coalesce(sum(amount) FILTER (isfraud = 1), 0) AS fraud_amount, fraud_rows / total_transactions AS fraud_rate
FROM (SELECT *, strftime(ingestion_date, '%Y_%m') AS year_month FROM silver_payments)
GROUP BY CUBE (year_month, transaction_type)
HAVING count(*) > 0
