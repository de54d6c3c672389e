-- The rows of `accepted` with their risk features.
SELECT *,
       oldbalanceorg - newbalanceorig AS sender_balance_diff,
       newbalancedest - oldbalancedest AS receiver_balance_diff,
       if(newbalanceorig = 0, 1, 0) AS is_full_depletion,
       if(amount > 200000, 1, 0) AS is_high_value,
       if(transaction_type IN ('TRANSFER', 'CASH_OUT'), 2, 0) AS type_risk,
       5 * isfraud + 4 * isflaggedfraud + 2 * is_high_value + 2 * is_full_depletion + type_risk AS risk_score
FROM accepted
