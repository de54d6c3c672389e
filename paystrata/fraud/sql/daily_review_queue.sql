WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY risk_score DESC, amount DESC NULLS LAST, transaction_id) AS place,
           count(*) OVER (PARTITION BY ingestion_date, sender_id) AS sender_rows
    FROM $scored_silver
    WHERE risk_score IS NOT NULL
), worst AS (
    FROM ordered
    QUALIFY place = min(place) OVER (PARTITION BY ingestion_date, sender_id)
)
SELECT ingestion_date, (row_number() OVER (PARTITION BY ingestion_date ORDER BY place))::INTEGER AS queue_rank,
       transaction_id, sender_id, receiver_id, amount, risk_score, sender_rows
FROM worst
QUALIFY queue_rank <= 20
