-- One standard row per OpenWeather daily element over the local calendar day of dt + timezone_offset.
WITH d AS (
  SELECT lat, lon, current_dt, timezone_offset, e,
         make_timestamp((CAST(floor((e.dt + timezone_offset) / 86400) AS BIGINT) * 86400 - timezone_offset) * 1000000) AS start
  FROM (SELECT lat, lon, current_dt, timezone_offset, unnest(daily) AS e FROM owm_onecall))
SELECT 'owm' AS service, lat, lon, make_timestamp(current_dt * 1000000) AS issued_at,
       start AS target_start, start + INTERVAL 24 HOUR AS target_finish,
       coalesce(e.rain, 0.0) + coalesce(e.snow, 0.0) AS precipitation_mm,
       e.weather[1].main AS main_desc, e.weather[1].description AS sub_desc,
       CASE WHEN (e.temp.morn IS NOT NULL)::INT + (e.temp.day IS NOT NULL)::INT + (e.temp.eve IS NOT NULL)::INT
                 + (e.temp.night IS NOT NULL)::INT > 0
            THEN (coalesce(e.temp.morn, 0.0) + coalesce(e.temp.day, 0.0) + coalesce(e.temp.eve, 0.0)
                  + coalesce(e.temp.night, 0.0))
                 / ((e.temp.morn IS NOT NULL)::INT + (e.temp.day IS NOT NULL)::INT + (e.temp.eve IS NOT NULL)::INT
                    + (e.temp.night IS NOT NULL)::INT) - 273.15 END AS temp_c,
       e.wind_speed AS wind_speed_ms, e.wind_deg AS wind_dir_deg, e.pop AS precipitation_prob, e.uvi AS uv_index,
       CAST(to_json(struct_pack(temp_min := e.temp.min, temp_max := e.temp.max, clouds := e.clouds,
                                humidity := e.humidity, pressure := e.pressure, dew_point := e.dew_point,
                                wind_gust := e.wind_gust, moon_phase := e.moon_phase)) AS VARCHAR) AS extra_conditions
FROM d
