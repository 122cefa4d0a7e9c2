-- Numbered stops beyond the third.
-- uses: stop_places, load_number_and_pay
SELECT source_file, kind, loadConfirmationNumber, count(*)::INT AS stops,
    list(zipcode ORDER BY position)[4:] AS dropped_zipcodes
FROM stop_blocks
JOIN stop_places USING (source_file, kind, position)
JOIN load_number_and_pay USING (source_file)
WHERE numbered
GROUP BY ALL HAVING count(*) > 3
