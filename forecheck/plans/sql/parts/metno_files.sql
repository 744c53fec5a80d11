-- MET Norway files by name (any folder), with location text, fetch time and version.
metno_files AS (
  SELECT path, body, modified_at,
    regexp_extract(regexp_extract(path, '[^/]+$'), '^metno_hr_fc_(-?[0-9]+(\.[0-9]+)?)_', 1) AS lat,
    regexp_extract(regexp_extract(path, '[^/]+$'), '^metno_hr_fc_-?[0-9]+(\.[0-9]+)?_(-?[0-9]+(\.[0-9]+)?)_', 2) AS lon,
    try_strptime(regexp_extract(regexp_extract(path, '[^/]+$'),
                 '^metno_hr_fc_-?[0-9]+(\.[0-9]+)?_-?[0-9]+(\.[0-9]+)?_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})', 3),
                 '%Y-%m-%d_%H-%M') AS fetched_at,
    CASE WHEN json_valid(body) THEN body END AS j
  FROM landed_files
  WHERE regexp_full_match(regexp_extract(path, '[^/]+$'), 'metno_hr_fc_(-?[0-9]+(\.[0-9]+)?)_(-?[0-9]+(\.[0-9]+)?)_.*\.json')
    AND path NOT LIKE '%/last_modified/%')
