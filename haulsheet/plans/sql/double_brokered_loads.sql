-- Shipments that several sources booked.
-- uses: current_loads
SELECT load_key, min(load_key) OVER shipment AS shipment_key, source,
    count(*) OVER shipment AS loads, count(DISTINCT source) OVER shipment AS sources,
    pay, (max(pay) OVER shipment - pay)::DECIMAL(18, 2) AS pay_gap
FROM current_loads WHERE COLUMNS('_zip|pickup_at') IS NOT NULL
WINDOW shipment AS (PARTITION BY origin_zip, pickup_at, dest_zip)
QUALIFY sources > 1
