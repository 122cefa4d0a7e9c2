-- One typed row per load.
-- uses: load_stops
SELECT load_key, source_file, source, nullif(trim(carrier_mc, $ws), '') AS carrier_mc,
    try_cast(regexp_extract(trim(totalcarrierpay, $ws), '^\d{1,16}\.\d\d$') AS DECIMAL(18, 2))
        AS pay,
    (SELECT count(*) FROM load_stops WHERE load_key = record.load_key)::INT AS stops,
    origin.state AS origin_state, origin.zipcode AS origin_zip, origin.start_at AS pickup_at,
    dest.state AS dest_state, dest.zipcode AS dest_zip, dest.start_at AS delivery_at
FROM latest_records AS record
LEFT JOIN (FROM load_stops WHERE kind = 'pickup' AND slot = 1) AS origin USING (load_key)
LEFT JOIN (
    FROM load_stops WHERE kind = 'delivery' QUALIFY slot = max(slot) OVER (PARTITION BY load_key)
) AS dest USING (load_key)
