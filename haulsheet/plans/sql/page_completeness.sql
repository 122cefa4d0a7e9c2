-- Lost and conflicting pages.
SELECT *, len(missing_pages) = 0 AS complete
FROM (
    SELECT path, max(pages) AS page_count,
        list_filter(generate_series(1, max(pages)), lambda n: n NOT IN any_value(present))::INT[]
            AS missing_pages,
        coalesce(list(page_no ORDER BY page_no) FILTER (texts > 1), []) AS conflicting_pages
    FROM (
        SELECT path, page_no, max(page_count) AS pages,
            count(DISTINCT coalesce(page_text, '')) AS texts,
            list(page_no) OVER (PARTITION BY path) AS present
        FROM pdf_pages GROUP BY path, page_no
    )
    GROUP BY path
)
