-- Every load against every load that starts where and soon after it ends.
-- uses: current_loads
SELECT load_key, candidates, best.load_key AS best_load_key, best.pay AS best_pay,
    best.pickup_at AS best_pickup_at
FROM (
    SELECT this.load_key, count(offer.load_key) AS candidates,
        first(offer ORDER BY offer.pay DESC, offer.pickup_at, offer.load_key) AS best
    FROM current_loads AS this LEFT JOIN current_loads AS offer
        ON offer.origin_zip = this.dest_zip AND offer.load_key != this.load_key
        AND offer.pay IS NOT NULL AND offer.pickup_at > this.delivery_at
        AND offer.pickup_at <= this.delivery_at + INTERVAL 48 HOURS
    WHERE this.dest_zip IS NOT NULL AND this.delivery_at IS NOT NULL
    GROUP BY this.load_key
)
