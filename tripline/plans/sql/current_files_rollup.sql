-- Daily rollup of the current trip files only.
SELECT CAST(tpep_pickup_datetime AS DATE) AS date,
       CAST(trunc(round(sum(CAST(passenger_count AS DECIMAL(38,10))), 1)) AS INTEGER) AS passengers,
       CAST(round(sum(CAST(trip_distance AS DECIMAL(38,10))), 2) AS DOUBLE) AS distance,
       CAST(round(CAST(max(trip_distance) AS DECIMAL(38,10)), 2) AS DOUBLE) AS max_trip_distance
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
