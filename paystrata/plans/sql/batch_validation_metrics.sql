SELECT source_file, ingestion_timestamp, sum(copies)::BIGINT AS total_records,
       total_records - count(validation_reason) AS valid_records, count(validation_reason) AS invalid_records,
       invalid_records / total_records AS failure_rate, if(failure_rate > 0.05, 'FAIL', 'PASS') AS verdict
FROM (SELECT *, count(*) AS copies FROM $judged_bronze GROUP BY ALL)
GROUP BY source_file, ingestion_timestamp
