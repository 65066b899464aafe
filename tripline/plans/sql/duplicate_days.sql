-- Days holding two or more rows, with their distinct totals.
SELECT date, count(*) AS rows,
       count(DISTINCT (passengers, distance, max_trip_distance)) AS distinct_totals,
       min(passengers) AS min_passengers, max(passengers) AS max_passengers
FROM daily_trip_analytics GROUP BY 1 HAVING count(*) >= 2
