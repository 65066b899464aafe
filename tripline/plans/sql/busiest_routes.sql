-- The ten busiest routes of each pickup month, their share of its trips and their revenue.
WITH trips AS (
  SELECT tpep_pickup_datetime AS t, pu_location_id, do_location_id, total_amount FROM trip_records
  UNION ALL
  SELECT tpep_pickup_datetime, pu_location_id, do_location_id, total_amount FROM trip_records_legacy
), routes AS (
  SELECT strftime(t, '%Y-%m') AS month, pu_location_id, do_location_id, count(*) AS trips, sum(total_amount) AS revenue
  FROM trips WHERE t IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY trips DESC, pu_location_id, do_location_id) AS rank,
         trips / sum(trips) OVER (PARTITION BY month) AS share
  FROM routes
)
SELECT month, CAST(rank AS INTEGER) AS rank, pu_location_id, do_location_id, trips, share, revenue FROM ranked WHERE rank <= 10
