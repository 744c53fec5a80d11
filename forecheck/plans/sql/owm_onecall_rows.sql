-- Valid pending OpenWeather documents not in the ledger: current fields hoisted, rainfall '1h' as last_hr,
-- the twenty scalar columns and the entry counts of the arrays.
WITH docs AS (
  SELECT path, body, 'owm_onecall' AS feed FROM landed_files
  WHERE regexp_matches(path, '^owm-[^/]*/[^/]+$') AND path NOT IN (SELECT path FROM load_ledger)),
{sql:parts/document_validity}
SELECT
  CASE WHEN json_type(j, '$.current.rain') = 'OBJECT' THEN struct_pack(last_hr := TRY_CAST(json_extract(json_extract(j, '$.current.rain'), '$."1h"') AS DOUBLE)) END AS current_rain,
  TRY_CAST(json_extract(j, '$.current.wind_speed') AS DOUBLE) AS current_wind_speed,
  TRY_CAST(json_extract(j, '$.current.visibility') AS DOUBLE) AS current_visibility,
  TRY_CAST(json_extract(j, '$.current.clouds') AS DOUBLE) AS current_clouds,
  TRY_CAST(json_extract(j, '$.current.dew_point') AS DOUBLE) AS current_dew_point,
  CASE WHEN json_type(j, '$.current.snow') = 'OBJECT' THEN struct_pack(last_hr := TRY_CAST(json_extract(json_extract(j, '$.current.snow'), '$."1h"') AS DOUBLE)) END AS current_snow,
  TRY_CAST(json_extract(j, '$.current.wind_gust') AS DOUBLE) AS current_wind_gust,
  TRY_CAST(json_extract(j, '$.current.uvi') AS DOUBLE) AS current_uvi,
  TRY_CAST(json_extract(j, '$.current.feels_like') AS DOUBLE) AS current_feels_like,
  TRY_CAST(json_extract(j, '$.current.humidity') AS DOUBLE) AS current_humidity,
  TRY_CAST(json_extract(j, '$.current.sunrise') AS BIGINT) AS current_sunrise,
  TRY_CAST(json_extract(j, '$.timezone_offset') AS BIGINT) AS timezone_offset,
  TRY_CAST(json_extract(j, '$.current.sunset') AS BIGINT) AS current_sunset,
  TRY_CAST(json_extract(j, '$.current.dt') AS BIGINT) AS current_dt,
  TRY_CAST(json_extract(j, '$.current.temp') AS DOUBLE) AS current_temp,
  TRY_CAST(json_extract(j, '$.lat') AS DOUBLE) AS lat,
  j->>'timezone' AS timezone,
  TRY_CAST(json_extract(j, '$.current.pressure') AS DOUBLE) AS current_pressure,
  TRY_CAST(json_extract(j, '$.current.wind_deg') AS DOUBLE) AS current_wind_deg,
  TRY_CAST(json_extract(j, '$.lon') AS DOUBLE) AS lon,
  CASE WHEN json_type(j, '$.current.weather') = 'ARRAY' THEN CAST(json_array_length(j, '$.current.weather') AS BIGINT) END AS n_current_weather,
  CASE WHEN json_type(j, '$.hourly') = 'ARRAY' THEN CAST(json_array_length(j, '$.hourly') AS BIGINT) END AS n_hourly,
  CASE WHEN json_type(j, '$.daily') = 'ARRAY' THEN CAST(json_array_length(j, '$.daily') AS BIGINT) END AS n_daily,
  CASE WHEN json_type(j, '$.alerts') = 'ARRAY' THEN CAST(json_array_length(j, '$.alerts') AS BIGINT) END AS n_alerts
FROM obj JOIN validity USING (path)
WHERE validity.valid
