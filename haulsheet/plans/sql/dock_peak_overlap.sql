-- The windows that cover each start of a window.
-- uses: load_stops
WITH windows AS (
    FROM load_stops WHERE customer IS NOT NULL AND zipcode IS NOT NULL AND start_at <= end_at
)
SELECT zipcode, customer, count(*) AS appointments, max(covering) AS peak,
    first(start_at ORDER BY covering DESC, start_at) AS peak_at
FROM (
    SELECT *, (
        SELECT count(*) FROM windows AS other
        WHERE other.zipcode = this.zipcode AND other.customer = this.customer
            AND this.start_at BETWEEN other.start_at AND other.end_at
    ) AS covering
    FROM windows AS this
)
GROUP BY ALL
