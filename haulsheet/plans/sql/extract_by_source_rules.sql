-- Each declared field by the matching rule with the lowest id.
SELECT source_file, field_name,
    coalesce(arg_min(if(value_kind = 'number', replace(raw, ',', ''), raw), rule_id)
        FILTER (raw != ''), '') AS value,
    min(rule_id) FILTER (raw != '') AS rule_id
FROM (
    SELECT *, trim(regexp_extract(
        regexp_replace(text, '\*{2,}', '', 'g'),
        '(?i)' || regexp_escape(nullif(label, '')) || '[ \t\x{A0}:|$]*' || CASE value_kind
            WHEN 'code' THEN '([A-Z0-9-]+)'
            WHEN 'number' THEN '(\d[\d,]*(\.\d+)?)'
            WHEN 'line' THEN '([^ \t\x{A0}:|$\r\n][^\r\n|]*)' END,
        1), $ws) AS raw
    FROM load_texts JOIN field_rules USING (source)
)
GROUP BY ALL
