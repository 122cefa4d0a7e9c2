-- The state of each text path.
-- uses: scan_pdf_tree
SELECT text_path, coalesce(pdfs, 0) AS pdfs, pdf_time, text_time,
    CASE WHEN pdf_time IS NULL THEN 'orphan'
         WHEN text_time IS NULL THEN 'not_converted'
         WHEN octet_length(content) = 0 THEN 'empty'
         WHEN text_time < pdf_time THEN 'stale'
         ELSE 'current' END AS status
FROM (SELECT text_path, count(*) pdfs, max(modificationtime) pdf_time FROM scan_pdf_tree GROUP BY 1)
FULL JOIN (
    SELECT path AS text_path, modificationtime AS text_time, content
    FROM text_files WHERE path LIKE '%.txt'
) USING (text_path)
