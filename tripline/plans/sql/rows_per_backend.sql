-- The daily table once per provider backend.
SELECT 'Google Cloud Platform' AS backend, date, passengers, distance, max_trip_distance, uuid FROM daily_trip_analytics
UNION ALL
SELECT 'Amazon Web Services', date, passengers, distance, max_trip_distance, uuid FROM daily_trip_analytics
