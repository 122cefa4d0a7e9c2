-- Each stop's place against its ZIP code.
-- uses: stored_slots
SELECT source_file, kind, slot, zipcode, known.city AS known_city, known.state AS known_state,
    CASE WHEN zipcode IS NULL THEN 'no_zip'
         WHEN known.city IS NULL THEN 'unknown_zip'
         WHEN lower(coalesce(stop.state, '')) != lower(trim(known.state, $ws)) THEN 'state_differs'
         WHEN lower(coalesce(stop.city, '')) != lower(trim(known.city, $ws)) THEN 'city_differs'
         ELSE 'ok' END AS status
FROM stored_slots AS stop LEFT JOIN zip_places AS known USING (zipcode)
WHERE coalesce(stop.city, stop.state, zipcode) IS NOT NULL
