WITH cells AS (
    SELECT ingestion_date,
           unnest(['type', 'nameorig', 'namedest', 'step', 'amount', 'oldbalanceorg', 'newbalanceorig',
                   'oldbalancedest', 'newbalancedest', 'isfraud', 'isflaggedfraud']) AS column_name,
           unnest([type, nameorig, namedest]) AS text,
           unnest([length(type), length(nameorig), length(namedest), step, amount, oldbalanceorg, newbalanceorig,
                   oldbalancedest, newbalancedest, isfraud, isflaggedfraud]) AS number
    FROM bronze_payments
)
SELECT ingestion_date, column_name, count(*) AS row_count, count(*) - count(number) AS null_count,
       greatest(count(DISTINCT text), count(DISTINCT number)) AS distinct_count,
       min(number) AS min_value, max(number) AS max_value
FROM cells
GROUP BY ALL
