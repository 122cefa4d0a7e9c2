-- Each block with its printed date, null unless that is a real one.
-- uses: stop_blocks
SELECT *,
    if(kind = 'pickup',
        regexp_extract(block, '(?i)Pick(?:up)?[\s]*Date[:\s]*([0-9/]+)', 1),
        regexp_extract(block, '(?i)Delivery[\s]*Date[:\s]*([0-9/]+)', 1)) AS printed,
    if(regexp_full_match(printed, '\d\d?/\d\d?/\d{4}') AND NOT ends_with(printed, '0000'),
        printed, NULL) AS day
FROM stop_blocks
