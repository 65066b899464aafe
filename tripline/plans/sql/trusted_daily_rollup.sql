-- Trusted and set-aside trips per pickup day, and the rollup of the trusted ones.
WITH trips AS (
  SELECT * FROM trip_records
  UNION ALL BY NAME
  SELECT * REPLACE (CAST(passenger_count AS DOUBLE) AS passenger_count) FROM trip_records_legacy
), timed AS (
  SELECT *, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d,
         TRY_CAST(substr(source_file, 17, 7) || '-01' AS DATE) AS month
  FROM trips
), marked AS (
  SELECT *, CASE
    WHEN p IS NULL OR d IS NULL THEN 'no_time'
    WHEN CAST(p AS DATE) < month - 1 OR CAST(p AS DATE) >= month + INTERVAL 1 MONTH THEN 'wrong_month'
    WHEN d < p THEN 'wrong_order'
    WHEN trip_distance IS NULL OR trip_distance < 0 THEN 'bad_distance'
    WHEN trip_distance > 0 AND (d = p OR trip_distance / (epoch(d - p) / 3600) > 100) THEN 'too_fast'
  END AS fault
  FROM timed
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY marked) AS copy FROM marked
), judged AS (
  SELECT *, fault IS NULL AND copy = 1 AS trusted FROM numbered
)
SELECT CAST(p AS DATE) AS date, count(*) FILTER (trusted) AS trips, count(*) FILTER (NOT trusted) AS set_aside,
       CAST(trunc(round(sum(CAST(passenger_count AS DECIMAL(38,10))) FILTER (trusted), 1)) AS INTEGER) AS passengers,
       CAST(round(sum(CAST(trip_distance AS DECIMAL(38,10))) FILTER (trusted), 2) AS DOUBLE) AS distance,
       CAST(round(CAST(max(trip_distance) FILTER (trusted) AS DECIMAL(38,10)), 2) AS DOUBLE) AS max_trip_distance
FROM judged WHERE p IS NOT NULL GROUP BY 1
