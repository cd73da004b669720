-- Rows breaking each trip rule for the June 2025 dataset, plus rows breaking none.
WITH r AS (
  SELECT (tpep_pickup_datetime < TIMESTAMP '2025-06-01' OR tpep_pickup_datetime >= TIMESTAMP '2025-07-01') AS out_of_month,
         (tpep_dropoff_datetime < tpep_pickup_datetime) AS negative_duration,
         (total_amount < 0) AS negative_total,
         (trip_distance = 0) AS zero_distance
  FROM trips)
SELECT 'out_of_month' AS reason, CAST(count(*) FILTER (WHERE out_of_month) AS BIGINT) AS rows FROM r
UNION ALL SELECT 'negative_duration', CAST(count(*) FILTER (WHERE negative_duration) AS BIGINT) FROM r
UNION ALL SELECT 'negative_total', CAST(count(*) FILTER (WHERE negative_total) AS BIGINT) FROM r
UNION ALL SELECT 'zero_distance', CAST(count(*) FILTER (WHERE zero_distance) AS BIGINT) FROM r
UNION ALL SELECT 'clean', CAST(count(*) FILTER (WHERE NOT coalesce(out_of_month, false)
    AND NOT coalesce(negative_duration, false) AND NOT coalesce(negative_total, false)
    AND NOT coalesce(zero_distance, false)) AS BIGINT) FROM r
