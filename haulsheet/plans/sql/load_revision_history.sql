-- The versions of each load.
-- uses: stored_values
WITH steps AS (
    SELECT load_key, processed_at, source_file, bool_or(is_first) AS is_first,
        coalesce(list(field ORDER BY field) FILTER (differs AND NOT is_first), []) AS changed
    FROM (
        SELECT *, row_number() OVER history = 1 AS is_first,
            folded IS DISTINCT FROM lag(folded) OVER history AS differs
        FROM stored_values WHERE load_key IS NOT NULL
        WINDOW history AS (PARTITION BY load_key, field ORDER BY processed_at, source_file)
    )
    GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (is_first OR len(changed) > 0)
        OVER (PARTITION BY load_key ORDER BY processed_at, source_file) AS version
    FROM steps
)
SELECT load_key, version::INT AS version,
    first(source_file ORDER BY processed_at, source_file) AS source_file,
    min(processed_at) AS valid_from,
    lead(min(processed_at)) OVER (PARTITION BY load_key ORDER BY version) AS valid_to,
    first(changed ORDER BY processed_at, source_file) AS changed_fields,
    count(*) AS files
FROM numbered GROUP BY load_key, version
