-- The loads table with every value folded.
SELECT nullif(lower(trim(COLUMNS(*), $ws)), '') FROM stored_loads
