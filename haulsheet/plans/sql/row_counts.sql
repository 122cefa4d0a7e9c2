-- The rows of each source at each stage.
SELECT source, coalesce(COLUMNS(* EXCLUDE source), 0)
FROM (SELECT source, count(*) AS pdf_files FROM pdf_files GROUP BY 1)
FULL JOIN (SELECT source, count(*) AS text_files FROM text_files GROUP BY 1) USING (source)
FULL JOIN (SELECT source, count(*) AS load_texts FROM load_texts GROUP BY 1) USING (source)
FULL JOIN (SELECT source, count(*) AS stored_loads FROM stored_loads GROUP BY 1) USING (source)
