-- Every truth value beside the value of the record's target.
-- uses: checked_values, truth_values
SELECT truth_id, truth.field, truth.load_key, target_file, source, raw,
    truth.folded AS expected, stored.folded AS actual,
    CASE WHEN target_file IS NULL THEN 'missing_record'
         WHEN expected IS DISTINCT FROM actual THEN 'mismatch'
         ELSE 'match' END AS status
FROM truth_values AS truth
LEFT JOIN (SELECT load_key, min(source_file) AS target_file FROM checked_values GROUP BY 1) target
    ON target.load_key = truth.load_key
LEFT JOIN checked_values AS stored ON source_file = target_file AND stored.field = truth.field
