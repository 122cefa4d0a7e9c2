-- Which documents are usable, and why the others are not.
-- uses: extracted_values
SELECT source_file, source, len(reasons) = 0 AS published, reasons
FROM (
    SELECT source_file, source, if(normalized = '', ['empty_text'], list_filter([
        if(max(value) FILTER (field = 'loadconfirmationnumber') = '', 'no_load_number', NULL),
        if(max(value) FILTER (field = 'totalcarrierpay') = '', 'no_pay', NULL),
        if(max(value) FILTER (field = 'carrier_mc') = '', 'no_carrier', NULL),
        if(max(value) FILTER (field LIKE 'pickup_city%') = '', 'no_pickup', NULL),
        if(max(value) FILTER (field LIKE 'delivery_city%') = '', 'no_delivery', NULL)
    ], lambda reason: reason IS NOT NULL)) AS reasons
    FROM extracted_values
    JOIN normalize_text USING (source_file)
    JOIN load_texts USING (source_file)
    GROUP BY source_file, source, normalized = ''
)
