-- The rows of `unhashed` with the id that their fields give. Amounts are spelt as the JVM spells them.
SELECT *,
       sha256(concat_ws('||', step, type,
           CASE WHEN isnan(amount) THEN 'NaN'
                WHEN amount = 0 OR (abs(amount) >= 0.001 AND abs(amount) < 1e7) THEN amount::VARCHAR
                ELSE regexp_replace(
                    list_filter([printf('%.' || digits || 'e', amount) FOR digits IN range(1, 17)],
                                lambda spelling: spelling::DOUBLE = amount)[1],
                    'e\+?(-?)0*(\d+)', 'E\1\2')
           END, nameorig, namedest)) AS hashed_id
FROM unhashed
