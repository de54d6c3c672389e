WITH sightings AS (
    SELECT DISTINCT transaction_id, source_file, ingestion_timestamp FROM bronze_payments
), attributed AS (
    SELECT source_file, ingestion_timestamp,
           first_value(source_file) OVER in_time AS first_file,
           first_value(ingestion_timestamp) OVER in_time AS first_loaded
    FROM sightings
    WINDOW in_time AS (PARTITION BY transaction_id ORDER BY ingestion_timestamp, source_file)
), resent AS (
    SELECT *, count(*) AS shared FROM attributed WHERE source_file <> first_file OR ingestion_timestamp <> first_loaded
    GROUP BY ALL
), main AS (
    SELECT *, sum(shared) OVER (PARTITION BY source_file, ingestion_timestamp) AS all_shared
    FROM resent
    QUALIFY row_number() OVER (PARTITION BY source_file, ingestion_timestamp ORDER BY shared DESC, first_loaded, first_file) = 1
)
SELECT source_file, ingestion_timestamp, payments, coalesce(all_shared, 0)::BIGINT AS resent_payments,
       resent_payments / payments AS resent_share, first_file AS main_source_file, first_loaded AS main_source_loaded,
       shared AS main_source_payments
FROM (SELECT source_file, ingestion_timestamp, count(*) AS payments FROM sightings GROUP BY ALL)
LEFT JOIN main USING (source_file, ingestion_timestamp)
