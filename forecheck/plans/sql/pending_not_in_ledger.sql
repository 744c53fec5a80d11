-- Pending files whose path the load ledger has not recorded.
SELECT path, timezone('UTC', modified_at) AS modified_at
FROM landed_files
WHERE (regexp_matches(path, '^[^/]+/kma/ultrashort/[^/]+$') OR regexp_matches(path, '^[^/]+/kma/current/[^/]+$')
       OR regexp_matches(path, '^[^/]+/nws/hourly/[^/]+$') OR regexp_matches(path, '^[^/]+/metno/hourly/[^/]+$')
       OR regexp_matches(path, '^owm-[^/]*/[^/]+$'))
  AND path NOT IN (SELECT path FROM load_ledger)
