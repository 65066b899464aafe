-- Page envelope of page 2, size 50, over the 2023 rows.
SELECT count(*) AS total, CAST(2 AS INTEGER) AS page, CAST(50 AS INTEGER) AS size,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE ceil(count(*) / 50) END AS INTEGER) AS pages
FROM daily_trip_analytics WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
