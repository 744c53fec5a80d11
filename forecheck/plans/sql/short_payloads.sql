-- Pending KMA forecast and NWS bodies with their size in UTF-8 bytes.
SELECT path, CAST(strlen(body) AS BIGINT) AS n_bytes, strlen(body) < 1000 AS is_short
FROM landed_files
WHERE regexp_matches(path, '^[^/]+/kma/ultrashort/[^/]+$') OR regexp_matches(path, '^[^/]+/nws/hourly/[^/]+$')
