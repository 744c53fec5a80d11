-- One standard one-hour row per OpenWeather hourly element; Kelvin to Celsius, absent rain or snow as 0.
SELECT 'owm' AS service, lat, lon, make_timestamp(current_dt * 1000000) AS issued_at,
       make_timestamp(h.dt * 1000000) AS target_start, make_timestamp(h.dt * 1000000) + INTERVAL 1 HOUR AS target_finish,
       coalesce(h.rain.last_hr, 0.0) + coalesce(h.snow.last_hr, 0.0) AS precipitation_mm,
       h.weather[1].main AS main_desc, h.weather[1].description AS sub_desc,
       h.temp - 273.15 AS temp_c, h.wind_speed AS wind_speed_ms, h.wind_deg AS wind_dir_deg,
       h.pop AS precipitation_prob, h.uvi AS uv_index,
       CAST(to_json(struct_pack(clouds := h.clouds, humidity := h.humidity, dew_point := h.dew_point,
                                visibility := h.visibility, pressure := h.pressure, feels_like := h.feels_like,
                                wind_gust := h.wind_gust)) AS VARCHAR) AS extra_conditions
FROM (SELECT lat, lon, current_dt, unnest(hourly) AS h FROM owm_onecall)
