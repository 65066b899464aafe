-- Positions 201 to 300 of the whole table in date, uuid order.
SELECT * FROM (
  SELECT date, passengers, distance, max_trip_distance, uuid,
         row_number() OVER (ORDER BY date, uuid, passengers, distance, max_trip_distance) AS position
  FROM daily_trip_analytics
) WHERE position BETWEEN 201 AND 300
