-- What each load's newest document would change.
-- uses: extracted_values, stream_latest_loads, stored_values, latest_records
SELECT old.load_key, old.field,
    CASE WHEN old.folded IS NULL THEN 'filled'
         WHEN trim(new.value, $ws) = '' THEN 'cleared'
         ELSE 'changed' END AS change,
    old.folded AS old_value, nullif(lower(trim(new.value, $ws)), '') AS new_value,
    old.source_file AS old_file, new.source_file AS new_file
FROM stored_values AS old
SEMI JOIN latest_records ON latest_records.source_file = old.source_file
JOIN stream_latest_loads AS newest ON newest.load_key = old.load_key
JOIN extracted_values AS new ON new.source_file = newest.source_file AND new.field = old.field
WHERE old_value IS DISTINCT FROM new_value
