-- Standard hourly rows of valid pending MET Norway files, conditions from the symbol code.
WITH docs AS (
  SELECT path, CASE WHEN json_valid(body) THEN body END AS j FROM landed_files
  WHERE regexp_matches(path, '^[^/]+/metno/hourly/[^/]+$')
    AND regexp_full_match(regexp_extract(path, '[^/]+$'), 'metno_hr_fc_.*\.json')),
ok AS (
  SELECT path, j FROM docs
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.properties.timeseries') = 'ARRAY'
    AND TRY_CAST(json_extract_string(j, '$.properties.meta.updated_at') AS TIMESTAMPTZ) IS NOT NULL),
steps AS (
  SELECT path, j, unnest(CAST(json_extract(j, '$.properties.timeseries') AS JSON[])) AS s FROM ok),
codes AS (
  SELECT code, min(main_desc) AS main_desc, min(sub_desc) AS sub_desc FROM condition_codes
  WHERE provider = 'metno' GROUP BY code)
SELECT 'metno' AS service,
  CAST(json_extract(j, '$.geometry.coordinates[1]') AS DOUBLE) AS lat,
  CAST(json_extract(j, '$.geometry.coordinates[0]') AS DOUBLE) AS lon,
  timezone('UTC', CAST(json_extract_string(j, '$.properties.meta.updated_at') AS TIMESTAMPTZ)) AS issued_at,
  timezone('UTC', TRY_CAST(s->>'time' AS TIMESTAMPTZ)) AS target_start,
  timezone('UTC', TRY_CAST(s->>'time' AS TIMESTAMPTZ)) + INTERVAL 1 HOUR AS target_finish,
  TRY_CAST(json_extract(s, '$.data.next_1_hours.details.precipitation_amount') AS DOUBLE) AS precipitation_mm,
  c.main_desc, c.sub_desc,
  TRY_CAST(json_extract(s, '$.data.instant.details.air_temperature') AS DOUBLE) AS temp_c,
  TRY_CAST(json_extract(s, '$.data.instant.details.wind_speed') AS DOUBLE) AS wind_speed_ms,
  TRY_CAST(json_extract(s, '$.data.instant.details.wind_from_direction') AS DOUBLE) AS wind_dir_deg
FROM steps
LEFT JOIN codes c ON c.code = regexp_replace(json_extract_string(s, '$.data.next_1_hours.summary.symbol_code'),
                                             '_(day|night|polartwilight)$', '')
