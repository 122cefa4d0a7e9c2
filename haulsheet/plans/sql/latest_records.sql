-- The record of each load that was processed last.
SELECT *, nullif(lower(trim(loadconfirmationnumber, $ws)), '') AS load_key
FROM stored_loads WHERE load_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY load_key ORDER BY processed_at DESC, source_file DESC) = 1
