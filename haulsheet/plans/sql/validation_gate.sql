-- The totals of a validation run.
-- uses: compared_values
SELECT count(DISTINCT truth_id) AS records,
    count(DISTINCT truth_id) FILTER (status = 'missing_record') AS missing_records,
    count(DISTINCT truth_id) FILTER (status = 'mismatch') AS mismatched_records,
    count(*) FILTER (status = 'match') AS matched_fields,
    count(*) FILTER (status = 'mismatch') AS mismatched_fields,
    count(*) FILTER (status != 'match') AS failed_fields,
    failed_fields = 0 AS passed
FROM compared_values
