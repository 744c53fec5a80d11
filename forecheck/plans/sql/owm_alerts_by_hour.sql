-- Distinct locations under each alert event per UTC hour h with start < h + 1h and end > h.
WITH a AS (
  SELECT DISTINCT lat, lon, al.event AS event, al.start AS s, al."end" AS e
  FROM owm_onecall, unnest(alerts) AS t(al)
  WHERE al.start IS NOT NULL AND al."end" IS NOT NULL),
h AS (
  SELECT event, lat, lon, unnest(range(CAST(floor(s / 3600.0) AS BIGINT), CAST(ceil(e / 3600.0) AS BIGINT))) AS k
  FROM a)
SELECT event, make_timestamp(k * 3600 * 1000000) AS hour_start,
       count(DISTINCT CAST(lat AS VARCHAR) || ',' || CAST(lon AS VARCHAR)) AS n_locations
FROM h
GROUP BY event, k
