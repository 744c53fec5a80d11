-- Files whose version differs from the previous file of the same location (by fetch time, then path).
WITH {sql:parts/metno_files},
v AS (
  SELECT path, lat, lon, fetched_at,
         coalesce(json_extract_string(j, '$.properties.meta.updated_at'), sha256(body)) AS version
  FROM metno_files),
l AS (
  SELECT *, lag(version) OVER (PARTITION BY lat, lon ORDER BY fetched_at NULLS FIRST, path) AS prev FROM v)
SELECT path, lat, lon, fetched_at, version FROM l WHERE prev IS NULL OR prev <> version
