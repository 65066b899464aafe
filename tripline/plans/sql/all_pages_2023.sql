-- Every 2023 row numbered into pages of 50.
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY date, uuid, passengers, distance, max_trip_distance) AS n
  FROM daily_trip_analytics WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
)
SELECT CAST(ceil(n / 50) AS INTEGER) AS page, CAST(n - 50 * (ceil(n / 50) - 1) AS INTEGER) AS item,
       uuid, date, distance, max_trip_distance, passengers
FROM numbered
