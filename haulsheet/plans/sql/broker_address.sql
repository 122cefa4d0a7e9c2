-- The broker's unlabelled address.
-- uses: invoice_sections
SELECT source_file,
    regexp_replace(trim(found.street, $ws), '[\s]+', ' ', 'g') AS broker_address,
    trim(found.city, $ws) AS broker_city,
    found.state AS broker_state,
    found.zipcode AS broker_zipcode
FROM (
    SELECT source_file, regexp_extract(
        section,
        '(?i)(\d{1,6}[\s]+[A-Z0-9#.,\s]+?)[\s]*,?[\s]*([A-Z\s]+),[\s]*([A-Z]{2})[\s]*(\d{5})',
        ['street', 'city', 'state', 'zipcode']
    ) AS found
    FROM invoice_sections
)
