-- The documents whose pages have all come.
-- uses: assemble_pages, page_completeness
SELECT path, page_count, text FROM assemble_pages JOIN page_completeness USING (path) WHERE complete
