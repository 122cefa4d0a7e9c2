-- The customer, city, state and ZIP code of each block.
-- uses: stop_blocks
SELECT source_file, kind, position,
    trim(if(kind = 'pickup',
        regexp_extract(
            block, '(?i)Customer[:\s]*([A-Z0-9 &.-]+?)[\s]*(Pick.?Up|Address|City|Zip|Phone|$)', 1),
        regexp_extract(
            block, '(?i)Customer[:\s]*([A-Z0-9 &.-]+?)[\s]*(Delivery|Address|City|Zip|Phone|$)', 1)
    )) AS customer,
    trim(regexp_extract(block, '(?i)City[:\s]*([A-Z\s]+),[\s]*([A-Z]{2})', 1), $ws) AS city,
    regexp_extract(block, '(?i)City[:\s]*([A-Z\s]+),[\s]*([A-Z]{2})', 2) AS state,
    regexp_extract(block, '(?i)Zip([\s]*Code)?[:\s]*(\d{5})', 2) AS zipcode
FROM stop_blocks
