-- The bold labels of each source.
SELECT source, label, count(DISTINCT source_file) AS documents, count(*) AS occurrences,
    min(modificationtime) AS first_seen, max(modificationtime) AS last_seen,
    (source, label) IN (SELECT source, lower(trim(label, $ws)) FROM field_rules) AS has_rule
FROM (
    SELECT source_file, source, modificationtime,
        lower(trim(unnest(regexp_extract_all(text, '\*\*([A-Za-z][^*:\r\n]{0,39}):\*\*', 1)), $ws))
            AS label
    FROM load_texts
)
GROUP BY source, label
