-- OpenWeather current conditions as standard observations with the 'owm' service record.
WITH svc AS (
  SELECT arg_min(struct_pack(service_id := service_id, name := name, website := website, is_closed := is_closed,
                             not_changed_since := not_changed_since), service_id) AS rec
  FROM weather_services WHERE name = 'owm')
SELECT struct_pack(id := CAST(NULL AS BIGINT),
                   geography := CAST(to_json(struct_pack(type := 'Point', coordinates := [lon, lat])) AS VARCHAR)) AS station,
       (SELECT rec FROM svc) AS obs_service,
       make_timestamp(current_dt * 1000000) AS observed_at,
       coalesce(current_rain.last_hr, 0.0) + coalesce(current_snow.last_hr, 0.0) AS precipitation_mm,
       current_weather[1].main AS main_desc, current_weather[1].description AS sub_desc,
       current_temp - 273.15 AS temp_c, current_wind_speed AS wind_speed_ms, current_wind_deg AS wind_dir_deg,
       CASE WHEN coalesce(current_rain.last_hr, 0.0) + coalesce(current_snow.last_hr, 0.0) > 0 THEN 1.0 ELSE 0.0 END
         AS precipitation_prob,
       current_uvi AS uv_index,
       CAST(to_json(struct_pack(humidity := current_humidity, pressure := current_pressure, clouds := current_clouds,
                                dew_point := current_dew_point, visibility := current_visibility,
                                feels_like := current_feels_like, wind_gust := current_wind_gust)) AS VARCHAR)
         AS extra_conditions
FROM owm_onecall
