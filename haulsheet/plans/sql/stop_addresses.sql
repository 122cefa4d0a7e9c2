-- The street of each block.
-- uses: stop_blocks
SELECT source_file, kind, position,
    trim(if(kind = 'pickup',
        regexp_extract(
            block, '(?i)Address[\s]*#1[:\s]*([A-Z0-9\s.,#-]+?)(\n|Pick(up)?[\s]*Time|$)', 1),
        regexp_extract(block, '(?i)Address[\s]*#1[:\s]*([A-Z0-9\s.,#-]+)', 1)
            .regexp_replace('(?i)\bDelivery[\s]*Time[\s]*[0-9 .,#A-EMPT-]*', '', 'g')
    ), $ws) AS address
FROM stop_blocks
