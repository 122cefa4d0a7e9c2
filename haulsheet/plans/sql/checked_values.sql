-- The stored values that truth records speak of, which include the file name.
-- uses: stored_values
SELECT source_file, source, load_key, field, folded FROM stored_values
UNION
SELECT source_file, source, load_key, 'source_file', nullif(lower(trim(source_file, $ws)), '')
FROM stored_values
