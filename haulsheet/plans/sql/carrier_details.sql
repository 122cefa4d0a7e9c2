-- The carrier block as one pattern, which DuckDB matches without backtracking.
-- uses: normalize_text
SELECT source_file, trim(COLUMNS('carrier_.*'), $ws)
FROM (
    SELECT source_file, unnest(regexp_extract(
        normalized,
        '(?is)' || concat_ws('.*?',
            'Trailer VIN Number',
            'Carrier[\s]+([A-Z0-9 &.-]+)',
            'MC[\s]*#[:\s]*(\d+)',
            'Address[:\s]*([A-Z0-9\s#.,-]+)',
            'City[:\s]*([A-Z\s]+),[\s]*([A-Z]{2})[\s]*(\d{5})',
            'Phone[:\s]*([0-9\s()-]+)',
            'Fax[:\s]*([0-9\s()-]*)',
            'Contact[:\s]*([A-Z\s.,()-]+?)(?:(?:Truck|Trailer) VIN Number|Total|Please Sign|$)'
        ),
        ['carrier_name', 'carrier_mc', 'carrier_address', 'carrier_city', 'carrier_state',
         'carrier_zipcode', 'carrier_phone', 'carrier_fax', 'carrier_contact']
    ))
    FROM normalize_text
)
