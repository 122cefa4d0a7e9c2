-- The stops of each current load.
-- uses: latest_records, stored_slots
SELECT load_key,
    (row_number() OVER (PARTITION BY load_key ORDER BY kind DESC, slot))::INT AS stop_no,
    kind, slot, upper(customer) AS customer, address, upper(city) AS city, upper(state) AS state,
    zipcode, start_at, end_at
FROM latest_records JOIN stored_slots USING (source_file)
