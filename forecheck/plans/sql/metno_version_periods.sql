-- Unbroken runs of one MET Norway version per location, from the files alone.
WITH files AS (
  SELECT path, regexp_extract(path, '[^/]+$') AS name, body FROM revised_files
  WHERE path NOT LIKE '%/last_modified/%'),
named AS (
  SELECT path, body, regexp_extract(name, '^metno_hr_fc_(-?[0-9]+(?:\.[0-9]+)?)_(-?[0-9]+(?:\.[0-9]+)?)_(.*)\.json$',
                                    ['lat', 'lon', 'rest']) AS n
  FROM files WHERE regexp_matches(name, '^metno_hr_fc_(-?[0-9]+(?:\.[0-9]+)?)_(-?[0-9]+(?:\.[0-9]+)?)_(.*)\.json$')),
timed AS (
  SELECT path, n.lat AS lat, n.lon AS lon,
    timezone('UTC', try_strptime(regexp_extract(n.rest, '^[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}'), '%Y-%m-%d_%H-%M')) AS fetched,
    coalesce(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.properties.meta.updated_at') END, sha256(body)) AS version
  FROM named),
marked AS (
  SELECT *, coalesce(version <> lag(version) OVER w, true) AS begins FROM timed WHERE fetched IS NOT NULL
  WINDOW w AS (PARTITION BY lat, lon ORDER BY fetched, path)),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY lat, lon ORDER BY fetched, path) AS period FROM marked),
periods AS (
  SELECT arg_min(path, (fetched, path)) AS path, lat, lon, any_value(version) AS version, min(fetched) AS valid_from, period, count(*) AS n_files
  FROM numbered GROUP BY lat, lon, period)
SELECT path, lat, lon, version, valid_from,
  lead(valid_from) OVER (PARTITION BY lat, lon ORDER BY period) AS valid_until, n_files
FROM periods
