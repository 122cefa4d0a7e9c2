-- The median pay per lane and month.
-- uses: current_loads
WITH months AS (
    SELECT origin_state, dest_state, date_trunc('month', pickup_at)::DATE AS month,
        count(*) AS loads,
        min(pay) AS min_pay, median(pay::DOUBLE) AS median_pay, max(pay) AS max_pay
    FROM current_loads WHERE COLUMNS('_state|pickup_at|pay') IS NOT NULL GROUP BY ALL
)
SELECT this.*, this.median_pay / nullif(previous.median_pay, 0) AS change_ratio
FROM months AS this LEFT JOIN months AS previous
    ON (previous.origin_state, previous.dest_state) = (this.origin_state, this.dest_state)
    AND previous.month + INTERVAL 1 MONTH = this.month
