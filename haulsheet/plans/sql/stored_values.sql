-- Every load field of every distinct stored record as a row of its own.
SELECT source_file, source, processed_at, load_key, field, raw,
    nullif(trim(raw, $ws), '') AS trimmed, lower(trimmed) AS folded
FROM (
    SELECT DISTINCT *, nullif(lower(trim(loadconfirmationnumber, $ws)), '') AS load_key
    FROM stored_loads
) UNPIVOT INCLUDE NULLS (
    raw FOR field IN (COLUMNS(* EXCLUDE (source_file, source, processed_at, load_key)))
)
