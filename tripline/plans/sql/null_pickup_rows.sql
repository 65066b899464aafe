-- Trip rows without a pickup time.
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
SELECT * FROM trips WHERE tpep_pickup_datetime IS NULL
