-- Routes lines split on commas into nine text columns; '\N' and empty fields are NULL.
SELECT dataset,
  NULLIF(NULLIF(split_part(line, ',', 1), '\N'), '') AS airline,
  NULLIF(NULLIF(split_part(line, ',', 2), '\N'), '') AS airline_id,
  NULLIF(NULLIF(split_part(line, ',', 3), '\N'), '') AS source_airport,
  NULLIF(NULLIF(split_part(line, ',', 4), '\N'), '') AS source_airport_id,
  NULLIF(NULLIF(split_part(line, ',', 5), '\N'), '') AS destination_airport,
  NULLIF(NULLIF(split_part(line, ',', 6), '\N'), '') AS destination_airport_id,
  NULLIF(NULLIF(split_part(line, ',', 7), '\N'), '') AS codeshare,
  NULLIF(NULLIF(split_part(line, ',', 8), '\N'), '') AS stops,
  NULLIF(NULLIF(split_part(line, ',', 9), '\N'), '') AS equipment
FROM flat_lines WHERE dataset LIKE 'flights-%' AND file = 'routes.dat'
