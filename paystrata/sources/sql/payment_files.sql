-- The landing files that are eligible for loading, with the date in their name.
WITH named AS (
    SELECT *, replace(replace(file_name, 'wallet_transactions_', ''), '.csv', '') AS digits
    FROM landing_files
    WHERE regexp_full_match(file_path, '/landing/[^/]*\.csv') AND contains(file_path, 'wallet')
)
SELECT * EXCLUDE (digits),
       CASE WHEN regexp_full_match(digits, '[0-9]{8}') THEN try_strptime(digits, '%Y%m%d')::DATE END AS ingestion_date
FROM named
