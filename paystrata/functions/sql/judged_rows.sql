-- The rows of `batch` with the names of the rules they break, null if none.
SELECT *,
       nullif(concat_ws(',',
           CASE WHEN amount <= 0 THEN 'INVALID_AMOUNT' END,
           CASE WHEN type NOT IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN')
                THEN 'INVALID_TRANSACTION_TYPE' END,
           CASE WHEN step IS NULL OR nameorig IS NULL OR namedest IS NULL THEN 'MISSING_REQUIRED_FIELDS' END,
           CASE WHEN least(oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest) < 0
                THEN 'NEGATIVE_OR_INVALID_BALANCE' END), '') AS validation_reason
FROM batch
