-- The trip source as it is: every row and column.
SELECT * FROM trips
