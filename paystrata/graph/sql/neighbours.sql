-- The distinct pairs of accounts on `transfers`, in both directions.
SELECT sender_id AS account_id, receiver_id AS neighbour_id FROM transfers
UNION
SELECT receiver_id, sender_id FROM transfers
