-- Daily table rows dated in 2023, both ends included.
SELECT date, passengers, distance, max_trip_distance, uuid FROM daily_trip_analytics
WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
