-- Each text cut before every trip marker but the first.
-- uses: normalize_text
SELECT source_file, piece_no::INT AS piece_no, len(parts)::INT AS pieces, piece_text,
    regexp_extract(piece_text, '(?i)Trip[\s]*#[:\s]*([A-Z0-9-]+)', 1) AS loadConfirmationNumber,
    regexp_extract(piece_text, '(?i)Total[\s]*(To|Carrier)[\s]*Pay[:$\s]*([\d,]+\.\d\d)', 2)
        .replace(',', '') AS totalCarrierPay
FROM (
    SELECT source_file,
        regexp_replace(normalized, '(?i)Trip[\s]*#', chr(13) || '\0', 'g')
            .regexp_replace('\r', '').string_split(chr(13)) AS parts
    FROM normalize_text
), unnest(parts) WITH ORDINALITY AS piece(piece_text, piece_no)
