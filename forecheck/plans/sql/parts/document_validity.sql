-- Body rules per feed over a CTE docs(path, feed, body); defines validity(path, valid).
parsed AS (
  SELECT path, feed, CASE WHEN json_valid(body) THEN body END AS j FROM docs),
obj AS (
  SELECT path, feed, j, coalesce(json_type(j) = 'OBJECT', false) AS is_obj FROM parsed),
kma_items AS (
  SELECT path, feed, unnest(CAST(json_extract(j, '$.response.body.items.item') AS JSON[])) AS item
  FROM obj
  WHERE is_obj AND feed IN ('kma_forecast', 'kma_observation')
    AND json_type(j, '$.response.body.items.item') = 'ARRAY'),
kma_bad AS (
  SELECT DISTINCT path FROM kma_items
  WHERE NOT coalesce(
    regexp_full_match(item->>'baseDate', '[0-9]{8}') AND regexp_full_match(item->>'baseTime', '[0-9]{4}')
    AND try_strptime((item->>'baseDate') || (item->>'baseTime'), '%Y%m%d%H%M') IS NOT NULL
    AND (feed = 'kma_observation' OR (
      regexp_full_match(item->>'fcstDate', '[0-9]{8}') AND regexp_full_match(item->>'fcstTime', '[0-9]{4}')
      AND try_strptime((item->>'fcstDate') || (item->>'fcstTime'), '%Y%m%d%H%M') IS NOT NULL)), false)),
owm_hours AS (
  SELECT path, unnest(CAST(json_extract(j, '$.hourly') AS JSON[])) AS h FROM obj
  WHERE is_obj AND feed = 'owm_onecall' AND json_type(j, '$.hourly') = 'ARRAY'),
owm_parts AS (
  SELECT path, json_type(j, '$.current.rain') AS t FROM obj WHERE is_obj AND feed = 'owm_onecall'
  UNION ALL SELECT path, json_type(j, '$.current.snow') FROM obj WHERE is_obj AND feed = 'owm_onecall'
  UNION ALL SELECT path, json_type(h, '$.rain') FROM owm_hours
  UNION ALL SELECT path, json_type(h, '$.snow') FROM owm_hours),
owm_bad AS (SELECT DISTINCT path FROM owm_parts WHERE t IS NOT NULL AND t <> 'OBJECT'),
validity AS (
  SELECT path, coalesce(is_obj AND CASE feed
      WHEN 'kma_forecast' THEN json_type(j, '$.response.body.items.item') = 'ARRAY' AND path NOT IN (SELECT path FROM kma_bad)
      WHEN 'kma_observation' THEN json_type(j, '$.response.body.items.item') = 'ARRAY' AND path NOT IN (SELECT path FROM kma_bad)
      WHEN 'nws_forecast' THEN coalesce(json_type(j, '$.properties') <> 'NULL', false) AND json_exists(j, '$.geometry')
      WHEN 'owm_onecall' THEN json_type(j, '$.current') = 'OBJECT' AND json_type(j, '$.hourly') = 'ARRAY'
                              AND path NOT IN (SELECT path FROM owm_bad)
      WHEN 'metno_forecast' THEN json_type(j, '$.properties.timeseries') = 'ARRAY' END, false) AS valid
  FROM obj)
