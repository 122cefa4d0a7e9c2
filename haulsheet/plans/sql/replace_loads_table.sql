-- uses: extracted_values, extract_by_source_rules
WITH old AS (
    SELECT column_name AS field, count(nullif(trim(value, $ws), '')) AS filled
    FROM (DESCRIBE stored_loads)
    LEFT JOIN (UNPIVOT stored_loads ON COLUMNS(*) INTO NAME name VALUE value) ON name = column_name
    GROUP BY 1
), added AS (
    SELECT DISTINCT field_name AS field FROM field_rules
    WHERE regexp_full_match(field_name, '[a-z0-9_]+') AND field_name NOT IN (SELECT field FROM old)
), new_values AS (
    SELECT field, value FROM extracted_values
    UNION ALL SELECT field, value FROM extract_by_source_rules JOIN added ON field = field_name
    UNION ALL SELECT 'source_file', source_file FROM load_texts
    UNION ALL SELECT 'processed_at', 'now' FROM load_texts
)
SELECT field,
    CASE WHEN old.filled IS NULL THEN 'added' WHEN field = 'source' THEN 'retired' ELSE 'kept' END
        AS change,
    (SELECT count(*) FROM stored_loads) AS old_rows, (SELECT count(*) FROM load_texts) AS new_rows,
    coalesce(old.filled, 0) AS old_filled, coalesce(new.filled, 0) AS new_filled
FROM old FULL JOIN added USING (field)
LEFT JOIN (
    SELECT field, count(nullif(trim(value, $ws), '')) AS filled FROM new_values GROUP BY 1
) AS new USING (field)
