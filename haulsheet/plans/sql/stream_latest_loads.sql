-- The newest document of each load.
-- uses: load_number_and_pay
SELECT lower(loadConfirmationNumber) AS load_key,
    last(source_file ORDER BY modificationtime, source_file) AS source_file,
    last(totalCarrierPay ORDER BY modificationtime, source_file) AS totalCarrierPay,
    min(modificationtime) AS first_seen, max(modificationtime) AS last_seen, count(*) AS documents
FROM load_number_and_pay JOIN load_texts USING (source_file)
WHERE loadConfirmationNumber != ''
GROUP BY 1
