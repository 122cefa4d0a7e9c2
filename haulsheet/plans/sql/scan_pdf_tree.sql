-- Each PDF with its text path, collisions and original.
SELECT path, source, length, modificationtime, text_path,
    count(*) OVER (PARTITION BY text_path) > 1 AS collides,
    if(octet_length(content) = 0, NULL, nullif(
        first(path) OVER (PARTITION BY source, content ORDER BY modificationtime, path), path
    )) AS copy_of
FROM (
    SELECT *, regexp_replace(path[:-5], '^pdf/', 'txt/') || '.txt' AS text_path
    FROM pdf_files WHERE path ILIKE '%.pdf'
)
