-- Daily rollup of all trip rows: exact decimal sums, rounded half up.
WITH trips AS (
  SELECT source_file, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
         passenger_count, trip_distance, ratecode_id, store_and_fwd_flag,
         pu_location_id, do_location_id, payment_type, fare_amount, tip_amount,
         tolls_amount, total_amount, congestion_surcharge, airport_fee
  FROM trip_records
  UNION ALL
  SELECT source_file, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE), trip_distance, ratecode_id, store_and_fwd_flag,
         pu_location_id, do_location_id, payment_type, fare_amount, tip_amount,
         tolls_amount, total_amount, congestion_surcharge, CAST(NULL AS DOUBLE)
  FROM trip_records_legacy
)
SELECT CAST(tpep_pickup_datetime AS DATE) AS date,
       CAST(trunc(round(sum(CAST(passenger_count AS DECIMAL(38,10))), 1)) AS INTEGER) AS passengers,
       CAST(round(sum(CAST(trip_distance AS DECIMAL(38,10))), 2) AS DOUBLE) AS distance,
       CAST(round(CAST(max(trip_distance) AS DECIMAL(38,10)), 2) AS DOUBLE) AS max_trip_distance
FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
