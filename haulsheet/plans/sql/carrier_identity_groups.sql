-- The transitive closure of shared numbers.
WITH RECURSIVE uses AS (
    SELECT DISTINCT trim(carrier_mc, $ws) AS mc,
        regexp_replace(unnest([carrier_phone, carrier_fax]), '\D', '', 'g') AS number
    FROM stored_loads WHERE mc != ''
), links AS (
    SELECT DISTINCT a.mc, b.mc AS other FROM uses AS a JOIN uses AS b USING (number)
    WHERE length(number) = 10 AND number != repeat(number[1], 10)
), reached(mc, other) AS (
    SELECT mc, mc FROM uses
    UNION
    SELECT reached.mc, links.other FROM reached JOIN links ON links.mc = reached.other
)
SELECT mc AS carrier_mc, min(other) AS group_mc, count(*) AS group_size FROM reached GROUP BY mc
