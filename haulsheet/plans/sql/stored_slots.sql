-- The used stop slots of every distinct stored record.
-- uses: typed_values
SELECT source_file, split_part(field, '_', 1) AS kind, field[-1]::INT AS slot,
    max(trimmed) FILTER (field LIKE '%customer%') AS customer,
    max(trimmed) FILTER (field LIKE '%address%') AS address,
    max(trimmed) FILTER (field LIKE '%city%') AS city,
    max(trimmed) FILTER (field LIKE '%state%') AS state,
    max(trimmed) FILTER (field LIKE '%zipcode%') AS zipcode,
    max(moment) FILTER (field LIKE '%start%') AS start_at,
    max(moment) FILTER (field LIKE '%end%') AS end_at
FROM typed_values WHERE field LIKE 'pickup%' OR field LIKE 'delivery%'
GROUP BY ALL HAVING count(trimmed) > 0
