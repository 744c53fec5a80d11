-- Newest version (updated_at) per location text, by the name's fetch time, ties to the greatest path.
WITH {sql:parts/metno_files},
v AS (
  SELECT lat, lon, path, fetched_at, json_extract_string(j, '$.properties.meta.updated_at') AS version
  FROM metno_files
  WHERE regexp_full_match(regexp_extract(path, '[^/]+$'),
          'metno_hr_fc_(-?[0-9]+(\.[0-9]+)?)_(-?[0-9]+(\.[0-9]+)?)_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}\.json'))
SELECT lat, lon, arg_max(version, (fetched_at, path)) AS version, max(fetched_at) AS fetched_at,
       arg_max(path, (fetched_at, path)) AS path
FROM v
WHERE version IS NOT NULL AND fetched_at IS NOT NULL
GROUP BY lat, lon
