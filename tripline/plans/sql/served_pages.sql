-- Rows of every valid read request's page.
WITH parsed AS (
  SELECT request_id, received_at,
         CASE WHEN cloud_provider IN ('Google Cloud Platform', 'Amazon Web Services') THEN cloud_provider END AS provider,
         CASE WHEN length(start_date) = 10 AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL
                  AND strftime(try_strptime(start_date, '%Y-%m-%d'), '%Y-%m-%d') = start_date
                  AND year(try_strptime(start_date, '%Y-%m-%d')) >= 1
             THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start_d,
         CASE WHEN length(end_date) = 10 AND regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(end_date, '%Y-%m-%d') IS NOT NULL
                  AND strftime(try_strptime(end_date, '%Y-%m-%d'), '%Y-%m-%d') = end_date
                  AND year(try_strptime(end_date, '%Y-%m-%d')) >= 1
             THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS end_d,
         coalesce(page, 1) AS page, coalesce(size, 50) AS size
  FROM analytics_requests
), checked AS (
  SELECT *, CASE WHEN provider IS NULL THEN 'cloud_provider'
                 WHEN start_d IS NULL THEN 'start_date'
                 WHEN end_d IS NULL THEN 'end_date'
                 WHEN page < 1 THEN 'page'
                 WHEN size < 1 OR size > 100 THEN 'size' END AS reason
  FROM parsed
), valid_reads AS (SELECT * FROM checked WHERE reason IS NULL)
, ranked AS (
  SELECT r.request_id, r.page, r.size, d.*,
         row_number() OVER (PARTITION BY r.request_id ORDER BY d.date, d.uuid, d.passengers, d.distance, d.max_trip_distance) AS n
  FROM valid_reads r JOIN daily_trip_analytics d ON d.date BETWEEN r.start_d AND r.end_d
)
SELECT request_id, CAST(n - (page - 1) * size AS INTEGER) AS item,
       uuid, date, distance, max_trip_distance, passengers
FROM ranked WHERE n > (page - 1) * size AND n <= page * size
