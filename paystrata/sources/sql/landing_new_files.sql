SELECT listed.file_path, listed.file_name, mod_time, status AS previous_status
FROM $payment_files AS listed
LEFT JOIN file_tracker USING (file_path)
WHERE status IS DISTINCT FROM 'SUCCESS'
