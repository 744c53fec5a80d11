-- Active target-hours of the archive span with no valid landed document of the target's feed and location.
WITH cat AS ({sql:landing_catalog}),
docs AS (
  SELECT c.path, c.feed, l.body FROM cat c JOIN landed_files l ON l.path = c.path
  WHERE c.feed <> 'unknown' AND c.folder <> 'invalid'),
{sql:parts/document_validity},
covered AS (
  SELECT DISTINCT c.feed,
    CASE WHEN c.feed IN ('kma_forecast', 'nws_forecast') THEN CAST(c.grid_x AS DOUBLE)
         WHEN c.feed IN ('owm_onecall', 'metno_forecast') THEN CAST(c.lat AS DOUBLE) ELSE 0 END AS a,
    CASE WHEN c.feed IN ('kma_forecast', 'nws_forecast') THEN CAST(c.grid_y AS DOUBLE)
         WHEN c.feed IN ('owm_onecall', 'metno_forecast') THEN CAST(c.lon AS DOUBLE) ELSE 0 END AS b,
    date_trunc('hour', c.fetched_at) AS hour_start
  FROM cat c JOIN validity v ON v.path = c.path
  WHERE v.valid AND c.folder <> 'invalid'),
targets AS (
  SELECT target_id, feed,
    CASE WHEN feed IN ('kma_forecast', 'nws_forecast') THEN CAST(grid_x AS DOUBLE)
         WHEN feed IN ('owm_onecall', 'metno_forecast') THEN lat ELSE 0 END AS a,
    CASE WHEN feed IN ('kma_forecast', 'nws_forecast') THEN CAST(grid_y AS DOUBLE)
         WHEN feed IN ('owm_onecall', 'metno_forecast') THEN lon ELSE 0 END AS b,
    unnest(range(TIMESTAMP '2025-12-17 00:00:00', TIMESTAMP '2026-01-14 00:00:00', INTERVAL 1 HOUR)) AS hour_start
  FROM fetch_targets WHERE active)
SELECT t.target_id, t.feed, t.hour_start
FROM targets t
WHERE NOT EXISTS (SELECT 1 FROM covered c
                  WHERE c.feed = t.feed AND c.a = t.a AND c.b = t.b AND c.hour_start = t.hour_start)
