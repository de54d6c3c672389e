WITH RECURSIVE transfers AS $transfers_between_accounts, links AS $neighbours,
reached (account_id, hops, nearest_seed) USING KEY (account_id) AS (
    SELECT DISTINCT receiver_id, 0, receiver_id FROM transfers WHERE isfraud = 1
    UNION ALL
    SELECT neighbour_id, min(hops) + 1, min(nearest_seed)
    FROM reached
    JOIN links USING (account_id)
    WHERE neighbour_id NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY neighbour_id
)
FROM (SELECT DISTINCT account_id FROM links)
LEFT JOIN reached USING (account_id)
