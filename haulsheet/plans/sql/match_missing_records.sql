-- Every candidate of every missing truth record, scored.
-- uses: checked_values, truth_values
WITH seekers AS (
    SELECT truth_id, load_key, list(folded ORDER BY field) AS expected,
        max(folded) FILTER (field = 'carrier_mc') AS mc,
        max(folded) FILTER (field = 'pickup_start_datetime_1') AS pickup
    FROM truth_values ANTI JOIN checked_values USING (load_key) GROUP BY ALL
), records AS (
    SELECT source_file, list(folded ORDER BY field) AS actual,
        max(folded) FILTER (field = 'carrier_mc') AS mc,
        max(folded) FILTER (field = 'pickup_start_datetime_1') AS pickup
    FROM checked_values WHERE field IN (SELECT DISTINCT field FROM truth_values) GROUP BY ALL
), scores AS (
    SELECT truth_id, source_file,
        len(list_filter(expected, lambda value, n: value IS NOT DISTINCT FROM actual[n])) AS score
    FROM seekers JOIN records USING (mc, pickup)
)
SELECT truth_id, load_key, count(score) AS candidates,
    first(source_file ORDER BY score DESC, source_file) AS best_source_file,
    max(score)::INT AS matched_fields
FROM seekers LEFT JOIN scores USING (truth_id) GROUP BY ALL
