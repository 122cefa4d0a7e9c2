-- The stored values, with those that are valid times parsed.
-- uses: stored_values
SELECT *,
    if(regexp_full_match(trimmed, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') AND trimmed >= '0001',
        try_strptime(trimmed, '%Y-%m-%dT%H:%M:%S'), NULL) AS moment
FROM stored_values
