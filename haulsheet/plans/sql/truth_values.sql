-- Every field of every truth record as a row of its own.
SELECT truth_id, load_key, field, raw, nullif(lower(trim(raw, $ws)), '') AS folded
FROM (SELECT *, nullif(lower(trim(loadconfirmationnumber, $ws)), '') AS load_key FROM keyed_loads)
UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE (truth_id, keyed_at, load_key))))
