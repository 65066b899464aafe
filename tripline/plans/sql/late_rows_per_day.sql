-- Per pickup day: rows in its own monthly file, in later files, in earlier files, and in files without a month.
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
, tagged AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS date,
         strftime(tpep_pickup_datetime, '%Y-%m') AS own,
         nullif(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1), '') AS fm
  FROM trips WHERE tpep_pickup_datetime IS NOT NULL
)
SELECT date, count(*) AS rows,
       count(*) FILTER (WHERE fm = own) AS own_file_rows,
       count(*) FILTER (WHERE fm > own) AS later_file_rows,
       count(*) FILTER (WHERE fm < own) AS earlier_file_rows,
       count(*) FILTER (WHERE fm IS NULL) AS other_rows
FROM tagged GROUP BY 1
