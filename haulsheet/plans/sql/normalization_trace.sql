-- Each text after each clean-up step. The join runs twice because its matches may overlap.
SELECT source_file,
    regexp_replace(coalesce(text, ''), '\*{2,}', '', 'g') AS strip_emphasis,
    (strip_emphasis)
        .regexp_replace('(?i)pickup([^\pL\pN_]|$)', 'Pickup\1', 'g')
        .regexp_replace('(?i)Del\.[\s]*Date', 'Delivery Date', 'g')
        .regexp_replace('(?i)Miami Lake,s', 'Miami Lakes', 'g') AS canonical_labels,
    (canonical_labels)
        .regexp_replace('[ \t\x{A0}]+', ' ', 'g')
        .regexp_replace('\r\n?', chr(10), 'g')
        .regexp_replace('\n{3,}', repeat(chr(10), 2), 'g') AS collapse_whitespace,
    (collapse_whitespace)
        .regexp_replace('([\pL\pN_])\n([A-Z0-9])', '\1 \2', 'g')
        .regexp_replace('([\pL\pN_])\n([A-Z0-9])', '\1 \2', 'g') AS join_wrapped_lines,
    (join_wrapped_lines)
        .regexp_split_to_array('[\n\v\f\x1C-\x1E\x{85}\x{2028}\x{2029}]')
        .list_transform(lambda line: trim(line, $ws || chr(31)))
        .list_filter(lambda line: line != '')
        .array_to_string(chr(10)) AS clean_lines
FROM load_texts
