-- Silver with the amount in whole cents and the day of the payment.
SELECT *,
       round(amount::VARCHAR::DECIMAL(26, 10) * 100)::BIGINT AS cents,
       DATE '2024-01-01' + floor((step - 1) / 24)::INTEGER AS event_date
FROM silver_payments
