-- Per source file: all rows, distinct rows (nulls equal) and repeats.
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
, all_rows AS (SELECT source_file, count(*) AS rows FROM trips GROUP BY 1)
, distinct_rows AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM trips) GROUP BY 1)
SELECT source_file, rows, distinct_rows, rows - distinct_rows AS repeated_rows
FROM all_rows JOIN distinct_rows USING (source_file)
