-- Precision and recall per source and field.
-- uses: compared_values
SELECT source, field,
    count(*) FILTER (expected = actual) AS correct,
    count(*) FILTER (expected != actual) AS wrong,
    count(expected) FILTER (actual IS NULL) AS missed,
    count(actual) FILTER (expected IS NULL) AS spurious,
    count(*) FILTER (coalesce(expected, actual) IS NULL) AS both_blank,
    correct / nullif(count(actual), 0) AS precision,
    correct / nullif(count(expected), 0) AS recall
FROM compared_values WHERE target_file IS NOT NULL GROUP BY source, field
