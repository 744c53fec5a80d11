-- Mean absolute temperature change between consecutive issues, by lead hour of the later issue.
WITH w AS (
  SELECT baseTimestamp, fcstTimestamp, nx, ny,
         max(CASE WHEN category = 'T1H' THEN CAST(fcstValue AS BIGINT) END) AS temp_c
  FROM kma_fc_long GROUP BY baseTimestamp, fcstTimestamp, nx, ny),
l AS (
  SELECT *, lag(temp_c) OVER (PARTITION BY nx, ny, fcstTimestamp ORDER BY baseTimestamp) AS prev FROM w)
SELECT CAST(floor((epoch_us(fcstTimestamp) - epoch_us(baseTimestamp)) / 3600000000.0) AS BIGINT) AS lead_hr,
       count(*) AS n_pairs, avg(abs(temp_c - prev)) AS mean_abs_change
FROM l
WHERE temp_c IS NOT NULL AND prev IS NOT NULL
GROUP BY 1
