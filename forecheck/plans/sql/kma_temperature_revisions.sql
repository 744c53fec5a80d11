-- Temperature forecast per grid and target hour across its issues.
WITH w AS (
  SELECT baseTimestamp, fcstTimestamp, nx, ny,
         max(CASE WHEN category = 'T1H' THEN CAST(fcstValue AS BIGINT) END) AS temp_c
  FROM kma_fc_long GROUP BY baseTimestamp, fcstTimestamp, nx, ny),
l AS (
  SELECT *, lag(temp_c) OVER (PARTITION BY nx, ny, fcstTimestamp ORDER BY baseTimestamp) AS prev FROM w)
SELECT nx, ny, timezone('UTC', fcstTimestamp) AS fcstTimestamp, count(*) AS n_issues,
       timezone('UTC', min(baseTimestamp)) AS first_issue, timezone('UTC', max(baseTimestamp)) AS last_issue,
       arg_min_null(temp_c, baseTimestamp) AS temp_first, arg_max_null(temp_c, baseTimestamp) AS temp_last,
       min(temp_c) AS temp_min, max(temp_c) AS temp_max,
       count(*) FILTER (WHERE temp_c IS NOT NULL AND prev IS NOT NULL AND temp_c <> prev) AS n_changes
FROM l
GROUP BY nx, ny, fcstTimestamp
