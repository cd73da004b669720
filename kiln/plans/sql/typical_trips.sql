-- Median minutes and amount per pair of zones, over the different trips that break no rule.
WITH clean AS (
  SELECT DISTINCT * FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2025-06-01' AND tpep_pickup_datetime < TIMESTAMP '2025-07-01'
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
    AND coalesce(total_amount >= 0, true) AND coalesce(trip_distance <> 0, true))
SELECT PULocationID, DOLocationID, count(*) AS trips,
       median(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6 AS median_minutes,
       median(total_amount) AS median_total
FROM clean GROUP BY ALL
