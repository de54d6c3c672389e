SELECT DISTINCT *
FROM $judged_bronze
WHERE validation_reason IS NOT NULL
