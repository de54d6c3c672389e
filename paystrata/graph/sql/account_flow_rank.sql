WITH RECURSIVE shares AS (
    SELECT sender_id, receiver_id, amount / sum(amount) OVER (PARTITION BY sender_id) AS share
    FROM $transfers_between_accounts
    WHERE amount > 0
), accounts AS (
    SELECT account_id, count(*) OVER () AS n, account_id IN (SELECT sender_id FROM shares) AS sends
    FROM (SELECT DISTINCT unnest([sender_id, receiver_id]) AS account_id FROM shares)
), ranks AS (
    SELECT 0 AS iteration, *, 1 / n AS flow_rank FROM accounts
    UNION ALL
    SELECT iteration + 1, account_id, n, sends,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(sends, 0, flow_rank)) OVER () / n)
    FROM ranks
    LEFT JOIN (
        SELECT receiver_id AS account_id, sum(flow_rank * share) AS received
        FROM ranks
        JOIN shares ON sender_id = account_id
        GROUP BY receiver_id
    ) USING (account_id)
    WHERE iteration < 20
)
SELECT account_id, flow_rank
FROM ranks
WHERE iteration = 20
