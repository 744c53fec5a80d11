-- Feed, folder, location and fetch time recovered from each file name (KST is +09:00).
WITH f AS (
  SELECT path, regexp_extract(path, '[^/]+$') AS name, regexp_extract(path, '([^/]+)/[^/]+$', 1) AS parent
  FROM landed_files
  WHERE path NOT LIKE '%/last_modified/%'),
m AS (
  SELECT path, name, CASE WHEN parent IN ('done', 'invalid') THEN parent ELSE 'pending' END AS folder,
    CASE
      WHEN regexp_full_match(name, 'kma_usfc_(-?[0-9]+)_(-?[0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})_KST\.json')
        THEN 'kma_forecast'
      WHEN regexp_full_match(name, 'kma_obs_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})_KST\.json')
        THEN 'kma_observation'
      WHEN regexp_full_match(name, 'nws_hr_fc_(-?[0-9]+)_(-?[0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.json')
        THEN 'nws_forecast'
      WHEN regexp_full_match(name, 'metno_hr_fc_(-?[0-9]+(\.[0-9]+)?)_(-?[0-9]+(\.[0-9]+)?)_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.json')
        THEN 'metno_forecast'
      WHEN regexp_full_match(name, '([0-9]{2}-[0-9]{2}-[0-9]{4}_[0-9]{2}-[0-9]{2}-[0-9]{2})_(-?[0-9]+(\.[0-9]+)?)_(-?[0-9]+(\.[0-9]+)?)\.json')
        THEN 'owm_onecall'
    END AS layout
  FROM f),
t AS (
  SELECT *,
    CASE layout
      WHEN 'kma_forecast' THEN try_strptime(regexp_extract(name, '_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})_KST\.json$', 1), '%Y-%m-%d_%H-%M') - INTERVAL 9 HOUR
      WHEN 'kma_observation' THEN try_strptime(regexp_extract(name, '_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})_KST\.json$', 1), '%Y-%m-%d_%H-%M') - INTERVAL 9 HOUR
      WHEN 'nws_forecast' THEN try_strptime(regexp_extract(name, '_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.json$', 1), '%Y-%m-%d_%H-%M')
      WHEN 'metno_forecast' THEN try_strptime(regexp_extract(name, '_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.json$', 1), '%Y-%m-%d_%H-%M')
      WHEN 'owm_onecall' THEN try_strptime(regexp_extract(name, '^([0-9]{2}-[0-9]{2}-[0-9]{4}_[0-9]{2}-[0-9]{2}-[0-9]{2})_', 1), '%m-%d-%Y_%H-%M-%S')
    END AS fetched_at
  FROM m),
k AS (
  SELECT *, CASE WHEN fetched_at IS NULL THEN 'unknown' ELSE layout END AS feed FROM t)
SELECT path, feed, folder,
  CASE WHEN feed = 'kma_forecast' THEN CAST(regexp_extract(name, '^kma_usfc_(-?[0-9]+)_', 1) AS BIGINT)
       WHEN feed = 'nws_forecast' THEN CAST(regexp_extract(name, '^nws_hr_fc_(-?[0-9]+)_', 1) AS BIGINT) END AS grid_x,
  CASE WHEN feed = 'kma_forecast' THEN CAST(regexp_extract(name, '^kma_usfc_-?[0-9]+_(-?[0-9]+)_', 1) AS BIGINT)
       WHEN feed = 'nws_forecast' THEN CAST(regexp_extract(name, '^nws_hr_fc_-?[0-9]+_(-?[0-9]+)_', 1) AS BIGINT) END AS grid_y,
  CASE WHEN feed = 'metno_forecast' THEN regexp_extract(name, '^metno_hr_fc_(-?[0-9]+(\.[0-9]+)?)_', 1)
       WHEN feed = 'owm_onecall' THEN regexp_extract(name, '^[0-9-]+_[0-9-]+_(-?[0-9]+(\.[0-9]+)?)_', 1) END AS lat,
  CASE WHEN feed = 'metno_forecast' THEN regexp_extract(name, '^metno_hr_fc_-?[0-9]+(\.[0-9]+)?_(-?[0-9]+(\.[0-9]+)?)_', 2)
       WHEN feed = 'owm_onecall' THEN regexp_extract(name, '_(-?[0-9]+(\.[0-9]+)?)\.json$', 1) END AS lon,
  CASE WHEN feed <> 'unknown' THEN fetched_at END AS fetched_at
FROM k
