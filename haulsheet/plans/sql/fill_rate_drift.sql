-- Monthly fill rates against the three months before.
-- uses: stored_values
SELECT source, month, field, records, filled / records AS fill_rate,
    coalesce(sum(records) OVER earlier, 0)::BIGINT AS baseline_records,
    sum(filled) OVER earlier / sum(records) OVER earlier AS baseline_rate,
    records >= 10 AND baseline_records >= 10
        AND 2 * filled * baseline_records < records * sum(filled) OVER earlier AS alert
FROM (
    SELECT source, processed_at[:7] AS month, field, count(*) AS records, count(trimmed) AS filled
    FROM stored_values GROUP BY ALL
)
WINDOW earlier AS (
    PARTITION BY source, field ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
)
