-- uses: stored_values, truth_values
WITH latest AS (
    SELECT nullif(lower(trim(source_file, $ws)), '') AS file, truth_id FROM keyed_loads
    QUALIFY row_number() OVER (PARTITION BY file ORDER BY keyed_at DESC, truth_id DESC) = 1
), paired AS (
    SELECT source_file, latest.truth_id, stored.field, stored.raw AS old_value,
        coalesce(trim(keyed.raw, $ws), '') AS new_value,
        keyed.field IS NOT NULL AND keyed.folded IS DISTINCT FROM stored.folded AS differs
    FROM stored_values AS stored
    LEFT JOIN latest ON file = lower(trim(source_file, $ws))
    LEFT JOIN truth_values AS keyed ON keyed.truth_id = latest.truth_id AND keyed.field = stored.field
)
SELECT source_file, truth_id,
    coalesce(list(field ORDER BY field) FILTER (differs), []) AS corrected_fields,
    coalesce(list(old_value ORDER BY field) FILTER (differs), []) AS old_values,
    coalesce(list(new_value ORDER BY field) FILTER (differs), []) AS new_values
FROM paired GROUP BY ALL
