-- The status of every truth field.
-- uses: compared_values
SELECT truth_id, field, load_key, status, raw AS expected, actual FROM compared_values
