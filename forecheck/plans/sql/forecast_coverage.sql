-- Distinct target hours per service, location and UTC day for scored one-hour forecasts.
SELECT service, location, date_trunc('day', timezone('UTC', target_start)) AS day_start,
       count(DISTINCT date_trunc('hour', timezone('UTC', target_start))) AS n_hours,
       count(DISTINCT date_trunc('hour', timezone('UTC', target_start))) / 24.0 AS coverage
FROM point_forecasts
WHERE target_finish - target_start = INTERVAL 1 HOUR
  AND floor((epoch_us(target_start) - epoch_us(issued_at)) / 3600000000.0) >= 0
GROUP BY 1, 2, 3
