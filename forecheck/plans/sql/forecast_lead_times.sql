-- Every standard forecast with its floored lead in whole hours.
SELECT service, location, timezone('UTC', issued_at) AS issued_at, timezone('UTC', target_start) AS target_start,
       timezone('UTC', target_finish) AS target_finish,
       CAST(floor((epoch_us(target_start) - epoch_us(issued_at)) / 3600000000.0) AS BIGINT) AS forecast_before_hr,
       floor((epoch_us(target_start) - epoch_us(issued_at)) / 3600000000.0) >= 0 AS scored
FROM point_forecasts
