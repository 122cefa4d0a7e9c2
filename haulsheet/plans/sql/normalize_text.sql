-- Each text as extraction reads it.
-- uses: normalization_trace
SELECT source_file, clean_lines AS normalized FROM normalization_trace
