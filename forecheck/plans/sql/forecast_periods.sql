-- UTC day, ISO week (Monday) and month starts of each forecast's target.
SELECT service, location, timezone('UTC', issued_at) AS issued_at, timezone('UTC', target_start) AS target_start,
       date_trunc('day', timezone('UTC', target_start)) AS day_start,
       date_trunc('week', timezone('UTC', target_start)) AS week_start,
       date_trunc('month', timezone('UTC', target_start)) AS month_start
FROM point_forecasts
