-- The appointment of each block as real times.
-- uses: stop_dates
SELECT source_file, kind, position,
    times[1] AS start_at,
    if(times[2] < times[1], times[2] + INTERVAL 1 DAY, times[2]) AS end_at,
    coalesce(times[2] < times[1], false) AS overnight
FROM (
    SELECT *,
        regexp_extract(
            block, '(?i)Time[:\s]*([0-9:]+(?: [AP]M)?)[\s]*-[\s]*([0-9:]+(?: [AP]M)?)', ['a', 'b']
        ) AS clocks,
        list_transform([clocks['a'], clocks['b']], lambda clock: try_strptime(day || ' ' || clock, [
            '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %I:%M %p', '%m/%d/%Y %I:%M:%S %p'
        ])) AS times
    FROM stop_dates
)
