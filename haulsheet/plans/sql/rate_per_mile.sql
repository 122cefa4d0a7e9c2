-- The length of each route and its pay per mile.
-- uses: current_loads
WITH points AS (
    SELECT load_key, stop_no, radians(latitude) AS lat, radians(longitude) AS lon
    FROM load_stops LEFT JOIN zip_places USING (zipcode)
), legs AS (
    SELECT a.load_key, 2 * 3958.8 * asin(sqrt(
        sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2
    )) AS leg
    FROM points AS a JOIN points AS b ON b.load_key = a.load_key AND b.stop_no = a.stop_no + 1
)
SELECT load_key, stops, pay, if(count(leg) = stops - 1, sum(leg), NULL) AS miles,
    if(miles >= 1, pay / miles, NULL) AS pay_per_mile
FROM current_loads LEFT JOIN legs USING (load_key) GROUP BY load_key, stops, pay
