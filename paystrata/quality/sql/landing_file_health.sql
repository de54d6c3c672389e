WITH headers AS (
    SELECT file_path, [trim(name, ' ') FOR name IN string_split(lower(header_line), ',')] AS given,
           ['step', 'type', 'amount', 'nameorig', 'oldbalanceorg', 'newbalanceorig', 'namedest', 'oldbalancedest',
            'newbalancedest', 'isfraud', 'isflaggedfraud'] AS expected
    FROM landing_files
)
SELECT file_path,
       CASE WHEN given IS NULL THEN 'MISSING' WHEN given = expected THEN 'OK'
            WHEN list_sort(given) = list_sort(expected) THEN 'REORDERED'
            WHEN given[:11] = expected THEN 'EXTENDED' ELSE 'OTHER' END AS header_state,
       count(line) AS line_count, count(*) FILTER (trim(line, ' ') = '') AS blank_lines,
       count(corrupt_record) AS malformed_lines,
       count(*) FILTER (trim(line, ' ') <> '') - count(DISTINCT line) FILTER (trim(line, ' ') <> '') AS repeated_lines
FROM headers
LEFT JOIN landing_lines USING (file_path)
LEFT JOIN $csv_typed_scan USING (file_path, line_id)
GROUP BY ALL
