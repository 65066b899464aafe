-- All rows of the daily table in served column order.
SELECT uuid, date, distance, max_trip_distance, passengers FROM daily_trip_analytics
