-- Each load against the 720 hours before it on its lane.
-- uses: current_loads
SELECT load_key, pay, peers, paid::DOUBLE / peers AS peer_mean,
    peers >= 5 AND (pay * peers > 2 * paid OR pay * peers * 2 < paid) AS suspect
FROM (
    SELECT load_key, pay, count(*) OVER recent AS peers, sum(pay) OVER recent AS paid
    FROM current_loads WHERE COLUMNS('_state|pickup_at|pay') IS NOT NULL
    WINDOW recent AS (
        PARTITION BY origin_state, dest_state ORDER BY pickup_at
        RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING
    )
)
