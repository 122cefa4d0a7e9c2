-- The two header fields.
-- uses: normalize_text
SELECT source_file,
    regexp_extract(normalized, '(?i)Trip[\s]*#[:\s]*([A-Z0-9-]+)', 1) AS loadConfirmationNumber,
    regexp_extract(normalized, '(?i)Total[\s]*(To|Carrier)[\s]*Pay[:$\s]*([\d,]+\.\d\d)', 2)
        .replace(',', '') AS totalCarrierPay
FROM normalize_text
