WITH batch AS $bronze_increment, accepted AS $merged_rows
SELECT * EXCLUDE (merge_action), merge_action
FROM $scored_rows
