-- The transitive closure of similar names within a ZIP code.
-- uses: stored_slots
WITH RECURSIVE names AS (
    SELECT zipcode, upper(regexp_replace(customer, '[^A-Za-z0-9]', '', 'g')) AS name,
        count(*) AS mentions
    FROM stored_slots WHERE zipcode IS NOT NULL AND name != '' GROUP BY ALL
), reached(zipcode, name, mentions, other, other_mentions) AS (
    SELECT zipcode, name, mentions, name, mentions FROM names
    UNION
    SELECT zipcode, reached.name, reached.mentions, names.name, names.mentions
    FROM reached JOIN names USING (zipcode)
    WHERE least(length(other), length(names.name)) >= 8 AND levenshtein(other, names.name) <= 2
)
SELECT zipcode, name, mentions,
    first(other ORDER BY other_mentions DESC, other) AS facility_name, count(*) AS variants
FROM reached GROUP BY ALL
