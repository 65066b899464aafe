-- New, unchanged, changed and old-only days of a fresh rollup against the daily table.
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
, batch AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS date,
         CAST(trunc(round(sum(CAST(passenger_count AS DECIMAL(38,10))), 1)) AS INTEGER) AS passengers,
       CAST(round(sum(CAST(trip_distance AS DECIMAL(38,10))), 2) AS DOUBLE) AS distance,
       CAST(round(CAST(max(trip_distance) AS DECIMAL(38,10)), 2) AS DOUBLE) AS max_trip_distance
  FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
), per_date AS (
  SELECT t.date, count(*) AS table_rows,
         bool_or(b.date IS NOT NULL
                 AND t.passengers IS NOT DISTINCT FROM b.passengers
                 AND t.distance IS NOT DISTINCT FROM b.distance
                 AND t.max_trip_distance IS NOT DISTINCT FROM b.max_trip_distance) AS same
  FROM daily_trip_analytics t LEFT JOIN batch b ON t.date = b.date
  GROUP BY 1
)
SELECT coalesce(p.date, b.date) AS date,
       coalesce(p.table_rows, 0) AS table_rows,
       CASE WHEN p.date IS NULL THEN 'new'
            WHEN b.date IS NULL THEN 'old_only'
            WHEN p.same THEN 'unchanged'
            ELSE 'changed' END AS status
FROM per_date p FULL JOIN batch b ON p.date = b.date
