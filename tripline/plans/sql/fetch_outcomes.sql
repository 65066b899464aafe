-- Months requested, fetched and missing per valid run.
WITH filled AS (
  SELECT run_id, submitted_at,
         coalesce(start_date, '2024-01-01') AS s,
         coalesce(end_date, '2024-05-01') AS e,
         coalesce(cloud_provider, 'Google Cloud Platform') AS p
  FROM run_requests
), parsed AS (
  SELECT run_id, submitted_at,
         CASE WHEN length(s) = 10 AND regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(s, '%Y-%m-%d') IS NOT NULL
                  AND strftime(try_strptime(s, '%Y-%m-%d'), '%Y-%m-%d') = s
                  AND year(try_strptime(s, '%Y-%m-%d')) >= 1
             THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE) END AS start_date,
         CASE WHEN length(e) = 10 AND regexp_full_match(e, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(e, '%Y-%m-%d') IS NOT NULL
                  AND strftime(try_strptime(e, '%Y-%m-%d'), '%Y-%m-%d') = e
                  AND year(try_strptime(e, '%Y-%m-%d')) >= 1
             THEN CAST(try_strptime(e, '%Y-%m-%d') AS DATE) END AS end_date,
         CASE WHEN p IN ('Google Cloud Platform', 'Amazon Web Services') THEN p END AS cloud_provider
  FROM filled
), checked AS (
  SELECT *, CASE WHEN start_date IS NULL THEN 'start_date'
                 WHEN end_date IS NULL THEN 'end_date'
                 WHEN cloud_provider IS NULL THEN 'cloud_provider' END AS reason
  FROM parsed
), valid_runs AS (SELECT * FROM checked WHERE reason IS NULL)
, months AS (
  SELECT run_id, m AS month_start
  FROM valid_runs, generate_series(CAST(date_trunc('month', start_date) AS TIMESTAMP), CAST(date_trunc('month', end_date) AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m)
  WHERE start_date <= end_date
    AND last_day(CAST(m AS DATE)) >= start_date AND last_day(CAST(m AS DATE)) <= end_date
), manifest AS (
  SELECT run_id, strftime(month_start, '%Y-%m') AS month,
         'yellow_tripdata_' || strftime(month_start, '%Y-%m') || '.parquet' AS file_name,
         'https://trip-data.example.net/trip-data/yellow_tripdata_' || strftime(month_start, '%Y-%m') || '.parquet' AS url
  FROM months
), status AS (
  SELECT m.*, coalesce(c.http_status, 404) AS http_status, coalesce(c.http_status, 404) = 200 AS fetched
  FROM manifest m LEFT JOIN file_catalog c ON m.url = c.url
)
, per_run AS (
  SELECT run_id, count(*) AS requested, count(*) FILTER (WHERE fetched) AS got,
         list_sort(list(month) FILTER (WHERE NOT fetched)) AS missing
  FROM status GROUP BY 1
)
SELECT v.run_id, CAST(coalesce(requested, 0) AS INTEGER) AS months_requested,
       CAST(coalesce(got, 0) AS INTEGER) AS months_fetched,
       coalesce(missing, CAST([] AS VARCHAR[])) AS missing,
       coalesce(got, 0) = 0 AS fails
FROM valid_runs v LEFT JOIN per_run p USING (run_id)
