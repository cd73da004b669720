-- Per pick-up zone: groups of identical trip rows (all columns equal, NULLs equal) and surplus copies.
WITH g AS (
  SELECT PULocationID, count(*) AS n FROM trips
  GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee
  HAVING count(*) > 1)
SELECT PULocationID, CAST(count(*) AS BIGINT) AS groups, CAST(sum(n - 1) AS BIGINT) AS surplus FROM g GROUP BY 1
