-- Per 'YYYY-MM' pick-up month: rows and the earliest and latest pick-up.
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, CAST(count(*) AS BIGINT) AS row_count,
       min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup
FROM trips GROUP BY 1
