-- One standard row per NWS period: ring centroid, Celsius, wind text to m/s, compass points to degrees.
WITH p AS (
  SELECT geometry, coalesce(updateTime, updated, generatedAt) AS issued_at, unnest(periods) AS q FROM nws_hourly),
g AS (
  SELECT *, CASE WHEN json_extract_string(geometry, '$.type') = 'Polygon'
                 THEN list_distinct(CAST(json_extract(geometry, '$.coordinates[0]') AS DOUBLE[][])) END AS ring,
         regexp_replace(q.shortForecast, '^\s+|\s+$', '', 'g') AS short,
         regexp_extract(trim(q.windSpeed), '^(-?[0-9]+(\.[0-9]+)?)(\s+to\s+(-?[0-9]+(\.[0-9]+)?))?\s*(\S+)$', 1) AS w1,
         regexp_extract(trim(q.windSpeed), '^(-?[0-9]+(\.[0-9]+)?)(\s+to\s+(-?[0-9]+(\.[0-9]+)?))?\s*(\S+)$', 4) AS w2,
         lower(regexp_extract(trim(q.windSpeed), '^(-?[0-9]+(\.[0-9]+)?)(\s+to\s+(-?[0-9]+(\.[0-9]+)?))?\s*(\S+)$', 6)) AS wu,
         list_position(['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW'],
                       upper(trim(q.windDirection))) AS compass
  FROM p),
codes AS (
  SELECT lower(regexp_replace(code, '^\s+|\s+$', '', 'g')) AS k, min(main_desc) AS main_desc
  FROM (SELECT DISTINCT provider, field, code, main_desc FROM condition_codes
        WHERE provider = 'nws' AND field = 'shortForecast') GROUP BY 1)
SELECT 'nws' AS service,
  CASE WHEN len(ring) > 0 THEN list_sum(list_transform(ring, lambda v: v[2])) / len(ring) END AS lat,
  CASE WHEN len(ring) > 0 THEN list_sum(list_transform(ring, lambda v: v[1])) / len(ring) END AS lon,
  timezone('UTC', issued_at) AS issued_at, timezone('UTC', q.startTime) AS target_start,
  timezone('UTC', q.endTime) AS target_finish, CAST(NULL AS DOUBLE) AS precipitation_mm,
  c.main_desc, short AS sub_desc,
  CASE WHEN upper(trim(q.temperatureUnit)) = 'F' THEN (CAST(q.temperature AS DOUBLE) - 32) * 5 / 9
       ELSE CAST(q.temperature AS DOUBLE) END AS temp_c,
  (CASE WHEN w2 = '' THEN TRY_CAST(NULLIF(w1, '') AS DOUBLE) ELSE (CAST(w1 AS DOUBLE) + CAST(w2 AS DOUBLE)) / 2 END)
    * CASE wu WHEN 'km/h' THEN 1 / 3.6 WHEN 'mph' THEN 0.44704 WHEN 'm/s' THEN 1.0 END AS wind_speed_ms,
  CASE WHEN compass > 0 THEN (compass - 1) * 22.5 END AS wind_dir_deg,
  CAST(NULL AS DOUBLE) AS precipitation_prob, CAST(NULL AS DOUBLE) AS uv_index,
  CAST(to_json(struct_pack(number := q.number, isDaytime := q.isDaytime, windSpeed := q.windSpeed,
                           windDirection := q.windDirection, temperatureTrend := q.temperatureTrend)) AS VARCHAR)
    AS extra_conditions
FROM g LEFT JOIN codes c ON c.k = lower(short)
