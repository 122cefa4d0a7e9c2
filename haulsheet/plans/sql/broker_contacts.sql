-- The broker's name, phone, fax and emails.
-- uses: invoice_sections
SELECT source_file,
    coalesce(regexp_extract(
        section, '(?i)' || regexp_escape(regexp_replace(brokers.broker_name, '\.$', '')) || '\.?'
    ), '') AS broker_name,
    regexp_extract(section, '(?i)Tel[:\s]*(\(?\d{3}\)?[-\s]?\d{3}[-\s]?\d{4})', 1) AS broker_phone,
    regexp_extract(section, '(?i)Fax[:\s]*(\(?\d{3}\)?[-\s]?\d{3}[-\s]?\d{4})', 1) AS broker_fax,
    regexp_extract_all(section, '[\pL\pN_.-]+@[\pL\pN_.-]+\.[\pL\pN_]+')
        .list_distinct().list_sort().array_to_string('; ') AS broker_email
FROM invoice_sections JOIN load_texts USING (source_file) LEFT JOIN brokers USING (source)
