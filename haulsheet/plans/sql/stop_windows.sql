-- The 24-hour appointment of each block.
-- uses: stop_dates
SELECT source_file, kind, position,
    coalesce(times[1], '') AS start_datetime, coalesce(times[2], '') AS end_datetime
FROM (
    SELECT *,
        regexp_extract(block, '(?i)Time[:\s]*([0-9:]+)[\s]*-[\s]*([0-9:]+)', ['a', 'b']) AS clocks,
        list_transform([clocks['a'], clocks['b']], lambda clock: strftime(
            try_strptime(day || ' ' || clock, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']),
            '%Y-%m-%dT%H:%M:%S')) AS times
    FROM stop_dates
)
