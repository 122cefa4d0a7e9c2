-- Documents and misses per source and UTC day.
-- uses: load_number_and_pay
SELECT source, to_timestamp(floor(epoch(modificationtime) / 86400) * 86400) AS window_start,
    count(*) AS documents,
    count(*) FILTER (normalized = '') AS empty_texts,
    count(*) FILTER (loadConfirmationNumber = '') AS no_load_number,
    count(*) FILTER (totalCarrierPay = '') AS no_pay
FROM load_number_and_pay JOIN normalize_text USING (source_file) JOIN load_texts USING (source_file)
GROUP BY ALL
