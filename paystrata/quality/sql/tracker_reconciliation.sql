WITH files AS (
    SELECT coalesce(file_path, source_file) AS file_path, status, row_count AS tracked_rows,
           count(source_file) AS bronze_rows, count(DISTINCT bronze_payments.ingestion_timestamp) AS loads
    FROM file_tracker
    FULL JOIN bronze_payments ON file_path = source_file
    GROUP BY ALL
)
SELECT *,
       CASE WHEN status IS NULL THEN 'UNTRACKED' WHEN status <> 'SUCCESS' THEN 'UNFINISHED'
            WHEN bronze_rows = 0 THEN 'ABSENT' WHEN loads > 1 THEN 'RELOADED'
            WHEN tracked_rows <> bronze_rows THEN 'COUNT_DIFFERS' ELSE 'OK' END AS finding
FROM files
