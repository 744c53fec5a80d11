-- Files directly under a feed prefix (OpenWeather: the root of an owm-* bucket).
SELECT path, body, timezone('UTC', modified_at) AS modified_at
FROM landed_files
WHERE regexp_matches(path, '^[^/]+/kma/ultrashort/[^/]+$') OR regexp_matches(path, '^[^/]+/kma/current/[^/]+$')
   OR regexp_matches(path, '^[^/]+/nws/hourly/[^/]+$') OR regexp_matches(path, '^[^/]+/metno/hourly/[^/]+$')
   OR regexp_matches(path, '^owm-[^/]*/[^/]+$')
