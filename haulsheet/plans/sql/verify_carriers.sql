-- Each record's carrier against the register.
SELECT DISTINCT source_file, trim(record.carrier_mc, $ws) AS carrier_mc,
    known.carrier_mc IS NOT NULL AS registered, known.carrier_name AS registered_name,
    nullif(lower(regexp_replace(record.carrier_name, '[^A-Za-z0-9]', '', 'g')), '')
        = nullif(lower(regexp_replace(known.carrier_name, '[^A-Za-z0-9]', '', 'g')), '')
        AS name_matches,
    nullif(regexp_replace(record.carrier_phone, '\D', '', 'g'), '')
        = nullif(regexp_replace(known.carrier_phone, '\D', '', 'g'), '') AS phone_matches
FROM stored_loads AS record
LEFT JOIN carriers AS known ON known.carrier_mc = trim(record.carrier_mc, $ws)
WHERE trim(record.carrier_mc, $ws) != ''
