-- Pending files and UTF-8 bytes per feed and validity, with each feed's body rules.
WITH docs AS (
  SELECT path, body,
    CASE WHEN regexp_matches(path, '^[^/]+/kma/ultrashort/[^/]+$') THEN 'kma_forecast'
         WHEN regexp_matches(path, '^[^/]+/kma/current/[^/]+$') THEN 'kma_observation'
         WHEN regexp_matches(path, '^[^/]+/nws/hourly/[^/]+$') THEN 'nws_forecast'
         WHEN regexp_matches(path, '^[^/]+/metno/hourly/[^/]+$') THEN 'metno_forecast'
         WHEN regexp_matches(path, '^owm-[^/]*/[^/]+$') THEN 'owm_onecall' END AS feed
  FROM landed_files
  WHERE regexp_matches(path, '^[^/]+/kma/(ultrashort|current)/[^/]+$') OR regexp_matches(path, '^[^/]+/nws/hourly/[^/]+$')
     OR regexp_matches(path, '^[^/]+/metno/hourly/[^/]+$') OR regexp_matches(path, '^owm-[^/]*/[^/]+$')),
{sql:parts/document_validity}
SELECT d.feed, v.valid, count(*) AS n_files, CAST(sum(strlen(d.body)) AS BIGINT) AS n_bytes
FROM docs d JOIN validity v ON v.path = d.path
GROUP BY 1, 2
