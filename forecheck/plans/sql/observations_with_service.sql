-- Each observation with the service record of the same name.
SELECT o.station.id AS station_id, timezone('UTC', o.observed_at) AS observed_at,
       s.service_id, s.name, s.website, s.is_closed, s.not_changed_since
FROM station_obs o LEFT JOIN weather_services s ON o.obs_service.name = s.name
