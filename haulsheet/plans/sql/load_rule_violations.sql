-- Malformed and impossible values.
-- uses: typed_values
SELECT source_file, field,
    CASE WHEN field = 'totalcarrierpay' AND NOT trimmed ~ '^\d{1,16}\.\d\d$' THEN 'bad_pay'
         WHEN field LIKE '%zipcode%' AND NOT trimmed ~ '^\d{5}$' THEN 'bad_zip'
         WHEN field LIKE '%state%' AND NOT trimmed ~ '^[A-Z]{2}$' THEN 'bad_state'
         WHEN field LIKE '%datetime%' AND moment IS NULL THEN 'bad_time' END AS rule,
    trimmed AS value
FROM typed_values WHERE trimmed IS NOT NULL AND rule IS NOT NULL
UNION ALL
SELECT source_file, late.field,
    if(late.field LIKE '%end%', 'ends_before_start', 'delivery_before_pickup'), late.trimmed
FROM typed_values AS late JOIN typed_values AS early USING (source_file)
WHERE late.moment < early.moment AND early.field = CASE
    WHEN late.field LIKE '%end_datetime%' THEN replace(late.field, 'end', 'start')
    WHEN late.field LIKE 'delivery_start%' THEN 'pickup_start_datetime_1' END
