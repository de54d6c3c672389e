-- The rows of `batch` that reach Silver, under Silver's column names.
SELECT * EXCLUDE (validation_reason, row_order, copy_no, is_tainted)
         RENAME (type AS transaction_type, nameorig AS sender_id, namedest AS receiver_id)
FROM $ranked_rows
WHERE copy_no = 1 AND NOT is_tainted
