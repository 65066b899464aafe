-- Per source file: rows, null pickups, pickup date bounds, rows outside the file's month.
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
SELECT source_file,
       count(*) AS rows,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickups,
       min(CAST(tpep_pickup_datetime AS DATE)) AS first_date,
       CAST(max(CAST(tpep_pickup_datetime AS DATE)) + INTERVAL 1 DAY AS DATE) AS end_date,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND (
           regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) = ''
           OR strftime(tpep_pickup_datetime, '%Y-%m') <> regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1)
       )) AS outside_month
FROM trips GROUP BY 1
