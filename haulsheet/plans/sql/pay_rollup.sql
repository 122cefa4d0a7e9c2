-- Pay by source, month and carrier, with subtotals.
-- uses: current_loads
SELECT ['carrier', 'month', 'source', 'all'][1 + bit_count(grouping(source, month, carrier_mc))]
        AS level,
    source, month, carrier_mc, count(*) AS loads, count(pay) AS priced_loads,
    sum(pay)::DECIMAL(28, 2) AS total_pay
FROM (SELECT *, strftime(pickup_at, '%Y-%m') AS month FROM current_loads)
GROUP BY ROLLUP (source, month, carrier_mc)
