WITH good AS (SELECT * EXCLUDE (validation_reason) FROM $judged_bronze WHERE validation_reason IS NULL),
batch AS (FROM good), accepted AS $surviving_rows
FROM $scored_rows
