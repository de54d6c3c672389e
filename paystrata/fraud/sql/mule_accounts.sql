WITH moves AS (FROM $priced_silver WHERE amount > 0 AND sender_id <> receiver_id), inflows AS (
    SELECT receiver_id AS account_id, event_date, sum(cents) AS inflow, count(DISTINCT sender_id) AS payers
    FROM moves
    WHERE transaction_type = 'TRANSFER'
    GROUP BY ALL
), outflows AS (
    SELECT sender_id AS account_id, event_date, sum(cents) AS outflow, count(DISTINCT receiver_id) AS payees
    FROM moves
    WHERE transaction_type IN ('TRANSFER', 'CASH_OUT')
    GROUP BY ALL
)
SELECT account_id, event_date, inflow::BIGINT AS inflow_cents, outflow::BIGINT AS outflow_cents, payers, payees,
       count(*) OVER (PARTITION BY account_id) AS alert_days
FROM inflows
JOIN outflows USING (account_id, event_date)
WHERE inflow > 20000000 AND 10 * outflow BETWEEN 9 * inflow AND 11 * inflow
