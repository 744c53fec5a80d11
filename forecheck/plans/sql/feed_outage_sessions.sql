-- Runs of consecutive missing hours per target (gaps and islands over the backfill list).
WITH missing AS ({sql:missing_fetches}),
g AS (
  SELECT *, CAST(epoch(hour_start) / 3600 AS BIGINT)
            - row_number() OVER (PARTITION BY target_id ORDER BY hour_start) AS grp
  FROM missing)
SELECT target_id, feed, min(hour_start) AS outage_start, max(hour_start) + INTERVAL 1 HOUR AS outage_end,
       count(*) AS n_hours
FROM g
GROUP BY target_id, feed, grp
