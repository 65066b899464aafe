-- Each rollup day with the MD5 of its date, grouped 8-4-4-4-12.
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
, days AS (SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS date FROM trips WHERE tpep_pickup_datetime IS NOT NULL)
, hashed AS (SELECT date, md5(strftime(date, '%Y-%m-%d')) AS h FROM days)
SELECT date, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS uuid
FROM hashed
