-- Positions 51 to 100 of the 2023 rows, served order.
SELECT uuid, date, distance, max_trip_distance, passengers FROM (
  SELECT *, row_number() OVER (ORDER BY date, uuid, passengers, distance, max_trip_distance) AS n
  FROM daily_trip_analytics WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
) WHERE n BETWEEN 51 AND 100
