-- Files, first and last fetch, and the largest gap between consecutive distinct fetch times.
WITH cat AS ({sql:landing_catalog}),
k AS (
  SELECT feed,
    CASE WHEN feed IN ('kma_forecast', 'nws_forecast') THEN CAST(grid_x AS VARCHAR) || ',' || CAST(grid_y AS VARCHAR)
         WHEN feed IN ('metno_forecast', 'owm_onecall') THEN lat || ',' || lon
         WHEN feed = 'kma_observation' THEN '' END AS location,
    fetched_at
  FROM cat WHERE feed <> 'unknown' AND fetched_at IS NOT NULL),
s AS (
  SELECT feed, location, count(*) AS n_files, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
  FROM k GROUP BY feed, location),
d AS (SELECT DISTINCT feed, location, fetched_at FROM k),
g AS (
  SELECT feed, location,
         max((epoch_us(fetched_at) - epoch_us(prev)) / 3600000000.0) AS max_gap_hours
  FROM (SELECT *, lag(fetched_at) OVER (PARTITION BY feed, location ORDER BY fetched_at) AS prev FROM d)
  GROUP BY feed, location)
SELECT s.feed, s.location, s.n_files, s.first_fetch, s.last_fetch, coalesce(g.max_gap_hours, 0.0) AS max_gap_hours
FROM s JOIN g USING (feed, location)
