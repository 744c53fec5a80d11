-- The latest issue per service, location, window and lead; ties by the nine measures, nulls last.
WITH l AS (
  SELECT *, CAST(floor((epoch_us(target_start) - epoch_us(issued_at)) / 3600000000.0) AS BIGINT) AS forecast_before_hr
  FROM point_forecasts),
r AS (
  SELECT *, row_number() OVER (
           PARTITION BY service, location, target_start, target_finish, forecast_before_hr
           ORDER BY issued_at DESC, precipitation_mm ASC NULLS LAST, main_desc ASC NULLS LAST,
                    sub_desc ASC NULLS LAST, temp_c ASC NULLS LAST, wind_speed_ms ASC NULLS LAST,
                    wind_dir_deg ASC NULLS LAST, precipitation_prob ASC NULLS LAST, uv_index ASC NULLS LAST,
                    extra_conditions ASC NULLS LAST, lat, lon) AS rn
  FROM l WHERE forecast_before_hr >= 0)
SELECT service, location, lat, lon, timezone('UTC', issued_at) AS issued_at,
       timezone('UTC', target_start) AS target_start, timezone('UTC', target_finish) AS target_finish,
       forecast_before_hr, precipitation_mm, main_desc, sub_desc, temp_c, wind_speed_ms, wind_dir_deg,
       precipitation_prob, uv_index, extra_conditions
FROM r WHERE rn = 1
