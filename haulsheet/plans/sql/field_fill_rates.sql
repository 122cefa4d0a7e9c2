-- How often each field is filled.
-- uses: stored_values
SELECT source, field, count(*) AS records, count(trimmed) AS filled, filled / records AS fill_rate
FROM stored_values GROUP BY GROUPING SETS ((source, field), (field))
