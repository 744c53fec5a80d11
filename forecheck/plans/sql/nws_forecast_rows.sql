-- Valid pending NWS documents not in the ledger: properties fields plus geometry text, one row per period.
WITH docs AS (
  SELECT path, CASE WHEN json_valid(body) THEN body END AS j FROM landed_files
  WHERE regexp_matches(path, '^[^/]+/nws/hourly/[^/]+$') AND path NOT IN (SELECT path FROM load_ledger)),
ok AS (
  SELECT path, j, json_extract(j, '$.properties') AS pr FROM docs
  WHERE json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.properties') <> 'NULL', false)
    AND json_exists(j, '$.geometry')),
p AS (
  SELECT *, CASE WHEN json_type(pr, '$.periods') = 'ARRAY' THEN CAST(json_extract(pr, '$.periods') AS JSON[]) END AS periods
  FROM ok),
r AS (
  SELECT *, unnest(CASE WHEN len(periods) > 0 THEN range(len(periods)) ELSE [NULL] END) AS pos FROM p),
e AS (SELECT *, CASE WHEN pos IS NOT NULL THEN periods[pos + 1] END AS q FROM r)
SELECT
  timezone('UTC', TRY_CAST(pr->>'updateTime' AS TIMESTAMPTZ)) AS updateTime,
  pr->>'validTimes' AS validTimes, pr->>'forecastGenerator' AS forecastGenerator,
  timezone('UTC', TRY_CAST(pr->>'updated' AS TIMESTAMPTZ)) AS updated,
  timezone('UTC', TRY_CAST(pr->>'generatedAt' AS TIMESTAMPTZ)) AS generatedAt,
  pr->>'units' AS units,
  CASE WHEN json_type(pr, '$.elevation') = 'OBJECT'
       THEN struct_pack(unitCode := pr->'elevation'->>'unitCode',
                        value := TRY_CAST(pr->'elevation'->>'value' AS DOUBLE)) END AS elevation,
  CASE WHEN json_type(j, '$.geometry') <> 'NULL' THEN CAST(json_extract(j, '$.geometry') AS VARCHAR) END AS geometry,
  CAST(pos AS BIGINT) AS period_pos,
  q->>'detailedForecast' AS detailedForecast, q->>'shortForecast' AS shortForecast,
  q->>'windDirection' AS windDirection, q->>'temperatureUnit' AS temperatureUnit, q->>'icon' AS icon,
  q->>'temperatureTrend' AS temperatureTrend,
  timezone('UTC', TRY_CAST(q->>'endTime' AS TIMESTAMPTZ)) AS endTime,
  TRY_CAST(q->>'temperature' AS BIGINT) AS temperature, TRY_CAST(q->>'isDaytime' AS BOOLEAN) AS isDaytime,
  timezone('UTC', TRY_CAST(q->>'startTime' AS TIMESTAMPTZ)) AS startTime, q->>'name' AS name,
  q->>'windSpeed' AS windSpeed, TRY_CAST(q->>'number' AS BIGINT) AS number
FROM e
