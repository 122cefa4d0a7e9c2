-- The part of each text that names the broker.
-- uses: normalize_text
SELECT source_file,
    regexp_extract(
        normalized, '(?is)Send Invoice to:(.*?)(Total Carrier Pay|Carrier([^\pL\pN_]|$)|$)', 1
    ) AS section
FROM normalize_text
