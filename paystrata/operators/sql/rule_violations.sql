SELECT * EXCLUDE (validation_reason), unnest(string_split(validation_reason, ',')) AS validation_reason
FROM $judged_bronze
