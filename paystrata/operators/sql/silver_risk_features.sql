SELECT transaction_id, sender_balance_diff, receiver_balance_diff, is_full_depletion, is_high_value, type_risk,
       risk_score
FROM $scored_silver
