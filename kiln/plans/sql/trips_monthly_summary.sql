-- Per pick-up month: rows, sum of cent-rounded total_amount, rows without passenger_count.
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS trip_count,
       CAST(sum(CAST(round(total_amount, 2) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount,
       CAST(count(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS null_passenger_rows
FROM trips GROUP BY 1
