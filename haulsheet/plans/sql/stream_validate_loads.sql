-- One verdict per truth record.
-- uses: compared_values
SELECT truth_id, target_file, max(status) AS status,
    (count(*) FILTER (status != 'match'))::INT AS failed_fields
FROM compared_values GROUP BY ALL
