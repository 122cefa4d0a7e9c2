-- Every value of the loads table as a row of its own, empty slots included.
-- uses: broker_contacts, broker_address, load_number_and_pay, carrier_details
-- uses: stop_places, stop_addresses, stop_windows
SELECT source_file, lower(field) AS field, value
FROM (
    FROM broker_contacts
    JOIN broker_address USING (source_file)
    JOIN load_number_and_pay USING (source_file)
    JOIN carrier_details USING (source_file)
) UNPIVOT (value FOR field IN (COLUMNS(* EXCLUDE source_file)))
UNION ALL
SELECT source_file, concat_ws('_', kind, part, position), coalesce(value, '')
FROM (
    FROM (
        SELECT source_file, kind, position::INT AS position
        FROM load_texts, (VALUES ('pickup'), ('delivery')) kinds(kind), range(1, 4) slots(position)
    )
    LEFT JOIN stop_places USING (source_file, kind, position)
    LEFT JOIN stop_addresses USING (source_file, kind, position)
    LEFT JOIN stop_windows USING (source_file, kind, position)
) UNPIVOT INCLUDE NULLS (value FOR part IN (COLUMNS(* EXCLUDE (source_file, kind, position))))
