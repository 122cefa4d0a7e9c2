-- The blocks after numbered markers, or else after keywords.
-- uses: normalize_text
SELECT source_file, kind, n::INT AS position, numbered, trim(raw, $ws) AS block
FROM (
    SELECT source_file, kind,
        regexp_split_to_array(normalized, '(?i)' || kind || '[\s]*#[\s]*\d+')[2:] AS parts,
        len(parts) > 0 AS numbered,
        CASE WHEN numbered THEN list_transform(parts, lambda part:
            regexp_replace(
                part, '(?is)(Send Invoice|Special Instructions|Total|Please Sign).*', ''))
        ELSE regexp_extract_all(
            regexp_replace(
                normalized, '(?i)Pickup|Delivery|Send Invoice|Total', chr(13) || '\0', 'g'),
            '(?i)' || kind || '([^\pL\pN_\r][^\r]*|$)', 1)
        END AS blocks
    FROM normalize_text, (VALUES ('pickup'), ('delivery')) AS kinds(kind)
), unnest(blocks) WITH ORDINALITY AS found(raw, n)
