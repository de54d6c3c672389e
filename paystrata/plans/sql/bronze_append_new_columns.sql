FROM bronze_payments
UNION ALL BY NAME
FROM bronze_resends
