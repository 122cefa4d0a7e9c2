-- The fields on which files of one load disagree.
-- uses: stored_values
SELECT load_key, field, count(*) AS files, count(DISTINCT coalesce(folded, '')) AS variants,
    any_value(earliest) AS first_value,
    count(*) FILTER (folded IS NOT DISTINCT FROM earliest) AS agreeing
FROM (
    SELECT *, first_value(folded) OVER (PARTITION BY load_key, field ORDER BY source_file) earliest
    FROM stored_values WHERE load_key IS NOT NULL
)
GROUP BY ALL HAVING variants > 1
