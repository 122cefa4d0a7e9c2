-- The truth fields that fail.
-- uses: validate_loads
FROM validate_loads WHERE status != 'match'
