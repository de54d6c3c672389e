WITH RECURSIVE transfers AS (FROM $transfers_between_accounts WHERE isfraud = 1), links AS $neighbours, reach AS (
    SELECT account_id, account_id AS start_id FROM links
    UNION
    SELECT neighbour_id, start_id FROM reach JOIN links USING (account_id) WHERE start_id < neighbour_id
), members AS (
    SELECT account_id, min(start_id) AS ring_id FROM reach GROUP BY ALL
), rings AS (
    SELECT ring_id, count(DISTINCT account_id) AS ring_size, count(transaction_id) AS ring_transfers,
           coalesce(sum(amount), 0) AS ring_amount
    FROM members
    LEFT JOIN transfers ON sender_id = account_id
    GROUP BY ALL
)
FROM members
JOIN rings USING (ring_id)
