WITH split AS (
    SELECT *, [nullif(trim(cell, '"'), '') FOR cell IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS cells
    FROM landing_lines
    WHERE trim(line, ' ') <> ''
), typed AS (
    SELECT *,
           [if(regexp_full_match(cell, '[+-]?[0-9]+'), try_cast(cell AS INTEGER), NULL) FOR cell IN cells] AS ints,
           [if(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
               try_cast(cell AS DOUBLE), NULL) FOR cell IN cells] AS doubles
    FROM split
)
SELECT line_id, file_path, ints[1] AS step, cells[2] AS type, doubles[3] AS amount, cells[4] AS nameorig,
       doubles[5] AS oldbalanceorg, doubles[6] AS newbalanceorig, cells[7] AS namedest, doubles[8] AS oldbalancedest,
       doubles[9] AS newbalancedest, ints[10] AS isfraud, ints[11] AS isflaggedfraud,
       CASE WHEN len(cells) <> 11
              OR list_bool_or([cells[i] IS NOT NULL AND ints[i] IS NULL FOR i IN [1, 10, 11]])
              OR list_bool_or([cells[i] IS NOT NULL AND doubles[i] IS NULL FOR i IN [3, 5, 6, 8, 9]])
            THEN line END AS corrupt_record
FROM typed
