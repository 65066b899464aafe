-- Load mode of every valid run.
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
SELECT run_id, cloud_provider,
       CASE cloud_provider WHEN 'Google Cloud Platform' THEN 'overwrite' ELSE 'upsert' END AS load_mode
FROM valid_runs
