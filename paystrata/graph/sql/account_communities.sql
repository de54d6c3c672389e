WITH RECURSIVE transfers AS $transfers_between_accounts, links AS $neighbours, voters AS (
    FROM links
    UNION
    SELECT account_id, account_id FROM links
), labels (iteration, labelled_id, community_id) AS (
    SELECT DISTINCT 0, account_id, account_id FROM links
    UNION ALL
    SELECT iteration + 1, account_id, community_id
    FROM labels
    JOIN voters ON neighbour_id = labelled_id
    WHERE iteration < 10
    GROUP BY iteration, account_id, community_id
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, community_id) = 1
)
SELECT labelled_id AS account_id, community_id, count(*) OVER community AS community_size,
       count(receiver_id) OVER community AS fraud_receivers
FROM labels
LEFT JOIN (SELECT DISTINCT receiver_id FROM transfers WHERE isfraud = 1) ON receiver_id = labelled_id
WHERE iteration = 10
WINDOW community AS (PARTITION BY community_id)
