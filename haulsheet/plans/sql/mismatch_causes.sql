-- The likely cause of each mismatch. DuckDB measures edits in bytes, so both values are first
-- respelled with one byte for each of their characters.
-- uses: compared_values
SELECT truth_id, field, expected, actual,
    levenshtein(
        translate(coalesce(expected, ''), alphabet, bytes),
        translate(coalesce(actual, ''), alphabet, bytes))::INT AS edit_distance,
    CASE WHEN actual IS NULL THEN 'missed'
         WHEN expected IS NULL THEN 'spurious'
         WHEN regexp_replace(expected, '[^a-z0-9]', '', 'g')
            = regexp_replace(actual, '[^a-z0-9]', '', 'g') THEN 'punctuation'
         WHEN starts_with(expected, actual) THEN 'truncated'
         WHEN starts_with(actual, expected) THEN 'overrun'
         WHEN edit_distance <= 2 THEN 'typo'
         ELSE 'other' END AS cause
FROM (
    SELECT *,
        string_split(concat(expected, actual), '').list_distinct().array_to_string('') AS alphabet,
        range(1, 128).list_transform(lambda code: chr(code::INT)).array_to_string('') AS bytes
    FROM compared_values WHERE status = 'mismatch'
)
