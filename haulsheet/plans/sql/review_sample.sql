-- Twenty unchecked records per source.
-- uses: stored_values, truth_values
SELECT source_file, source,
    (row_number() OVER (PARTITION BY source ORDER BY sha256(source_file)))::INT AS draw,
    count(*) OVER (PARTITION BY source) AS eligible,
    eligible / least(eligible, 20) AS weight
FROM (
    SELECT DISTINCT source_file, source FROM stored_values ANTI JOIN truth_values USING (load_key)
)
QUALIFY draw <= 20
