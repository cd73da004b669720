-- One fingerprint per dataset: the first 16 hex digits of SHA-256 over, by position,
-- location '|' metadata (or 'unknown') and a newline, using each position's latest observation.
WITH c AS (SELECT DISTINCT * FROM source_checks),
l AS (
  SELECT dataset, position,
         arg_max(struct_pack(location := location, metadata := metadata),
                 struct_pack(t := checked_at, known := metadata IS NOT NULL, m := metadata)) AS o
  FROM c GROUP BY dataset, position)
SELECT dataset,
       left(sha256(string_agg(o.location || '|' || coalesce(o.metadata, 'unknown') || chr(10), '' ORDER BY position)), 16)
         AS fingerprint,
       bool_or(o.metadata IS NULL) AS degraded,
       CAST(count(*) AS INTEGER) AS sources
FROM l GROUP BY dataset
