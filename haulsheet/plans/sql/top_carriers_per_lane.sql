-- The three busiest carriers of each lane.
-- uses: current_loads
SELECT origin_state, dest_state,
    (row_number() OVER (lane ORDER BY loads DESC, total_pay DESC, carrier_mc))::INT AS place,
    carrier_mc, loads, total_pay, loads / sum(loads) OVER lane AS share
FROM (
    SELECT origin_state, dest_state, carrier_mc, count(*) AS loads,
        coalesce(sum(pay), 0)::DECIMAL(28, 2) AS total_pay
    FROM current_loads WHERE COLUMNS('_state|carrier_mc') IS NOT NULL GROUP BY ALL
)
WINDOW lane AS (PARTITION BY origin_state, dest_state)
QUALIFY place <= 3
