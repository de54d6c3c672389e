WITH transfers AS $transfers_between_accounts
SELECT a.transaction_id AS first_id, b.transaction_id AS second_id, c.transaction_id AS third_id,
       a.sender_id AS account_a, b.sender_id AS account_b, c.sender_id AS account_c,
       c.step - a.step AS hours, least(a.amount, b.amount, c.amount) AS min_amount
FROM transfers AS a
JOIN transfers AS b ON b.sender_id = a.receiver_id AND b.step > a.step
JOIN transfers AS c ON c.sender_id = b.receiver_id AND c.receiver_id = a.sender_id AND c.step > b.step
WHERE c.step - a.step <= 72
