-- One text per document from the latest decode of each page.
SELECT path,
    coalesce(string_agg(nullif(page_text, '') || chr(10), '' ORDER BY page_no), '') AS text,
    count(*)::INT AS pages, count(nullif(page_text, ''))::INT AS text_pages
FROM (
    FROM pdf_pages
    QUALIFY row_number() OVER (PARTITION BY path, page_no ORDER BY decoded_at DESC) = 1
)
GROUP BY path
