-- All rows of the daily table, stored order.
SELECT date, passengers, distance, max_trip_distance, uuid FROM daily_trip_analytics
